"""Quality of documents from their text and from where they stand.

A classifier trained on labelled documents judges each text.  Its evidence is
pooled by site and by section of a site, and the pools are shrunk: a section
with few documents leans on its site, a small site on the whole collection.
How far they lean follows from how much sites differ (empirical Bayes).  The
document's own evidence then moves the odds that its section gives it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.text import words
from amity.session import materialize

# Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 50_000
# Sites and their sections, from wide to narrow.
LEVELS = (("source",), ("source", "lang"))
# From this probability on a document is kept.
KEPT_FROM = 0.5

_LIMIT = 1e-4


def text_features(text: Column) -> dict[str, Column]:
    """Numbers that describe a text's form, all near 0 to 1; 0 for null and blank texts."""
    whole = F.coalesce(text, F.lit(""))
    word_list = words(text)
    n_words, n_chars = F.greatest(F.size(word_list), F.lit(1)), F.greatest(F.char_length(whole), F.lit(1))

    def per_word(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern)) / n_words

    return {
        "symbols": per_word(r"[#*$%&|<>]+"),
        "odd_endings": per_word(r"[!?]{2,}"),
        "capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")) / n_chars,
        "digits": F.regexp_count(whole, F.lit(r"[0-9]")) / n_chars,
        "distinct": F.size(F.array_distinct(word_list)) / n_words,
        "word_length": n_chars / n_words / 10,
        "size": F.log10(n_words + 1) / 5,
        "lines": per_word("\n"),
    }


def _logit(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(1 - _LIMIT)), F.lit(_LIMIT))
    return F.log(bounded / (1 - bounded))


def _fitted(described: DataFrame, labels: DataFrame, names: list[str]) -> Column:
    """Log-odds of good quality as a linear expression of the features."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    sample = described.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    train = materialize(VectorAssembler(inputCols=names, outputCol="features").transform(sample.select("label", *names)))
    if train.select("label").distinct().count() < 2:
        return F.lit(0.0)
    model = LogisticRegression(regParam=0.001).fit(train)
    terms = [F.col(n) * float(w) for n, w in zip(names, model.coefficients)]
    return sum(terms, F.lit(float(model.intercept)))


def _pooled(scored: DataFrame, levels: tuple[tuple[str, ...], ...]) -> DataFrame:
    """``scored`` with ``prior``: the shrunk mean evidence of each document's section."""
    mean = scored.agg(F.avg("evidence")).first()[0] or 0.5
    pooled = scored.withColumn("prior", F.lit(float(mean)))
    for level in levels:
        pools = materialize(
            pooled.groupBy(*level).agg(
                F.count(F.lit(1)).alias("_n"), F.avg("evidence").alias("_mean"), F.var_pop("evidence").alias("_within"), F.first("prior").alias("_parent")
            )
        )
        spread = pools.agg(
            (F.sum(F.col("_n") * F.col("_within")) / F.sum("_n")).alias("within"),
            F.avg((F.col("_mean") - F.col("_parent")) ** 2 - F.col("_within") / F.col("_n")).alias("between"),
        ).first()
        # Documents that the parent's mean counts for.
        strength = (spread["within"] or 0) / max(spread["between"] or 0, 1e-6)
        strength = min(max(strength, 1.0), 1e6) if math.isfinite(strength) else 1e6
        shrunk = (F.col("_n") * F.col("_mean") + strength * F.col("_parent")) / (F.col("_n") + strength)
        names = {c: f"_{i}" for i, c in enumerate(level)}
        small = materialize(pools.select(*[F.col(c).alias(n) for c, n in names.items()], shrunk.alias("_prior")))
        same = [pooled[c].eqNullSafe(small[n]) for c, n in names.items()]
        pooled = pooled.join(small, same, "left").withColumn("prior", F.col("_prior")).drop("_prior", *names.values())
    return pooled.withColumn("_all", F.lit(float(mean)))


def score_documents(
    documents: DataFrame, labels: DataFrame, levels: tuple[tuple[str, ...], ...] = LEVELS
) -> DataFrame:
    """``doc_id, evidence, prior, quality, kept`` for every row of ``documents``.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad); null labels are left
    out, and with labels of one kind only every document's evidence is even.
    ``evidence`` is the classifier's probability, ``prior`` that of the
    document's site and section, ``quality`` both together.  Null texts count as
    empty, null sites as a site of their own; repeated rows each get a row.
    ``levels`` names the columns that tell sites and their sections apart, from
    wide to narrow, such as host and path where documents have them.
    """
    features = text_features(F.col("text"))
    names = list(features)
    sections = list(dict.fromkeys(column for level in levels for column in level))
    described = materialize(documents.select("doc_id", *sections, *[c.cast("double").alias(n) for n, c in features.items()]))
    odds = _fitted(described, labels, names)
    scored = materialize(described.select("doc_id", *sections, (1 / (1 + F.exp(-odds))).alias("evidence")))
    pooled = _pooled(scored, levels)
    both = _logit(F.col("evidence")) + _logit(F.col("prior")) - _logit(F.col("_all"))
    quality = 1 / (1 + F.exp(-both))
    return pooled.select("doc_id", "evidence", "prior", quality.alias("quality"), (quality >= KEPT_FROM).alias("kept"))
