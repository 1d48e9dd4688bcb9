"""License phrases and notices in texts.

Phrases are found word by word.  Notices are found by an exact set-similarity
join of text blocks with notice templates: a block holds a notice if it has
enough of the template's distinct words.  Every line begins a block, which goes
on into the next lines, as notices are often wrapped.  Only texts that have
enough of a template's words at all are cut into blocks.  Words are ordered by
how rare they are in all blocks.  A block can only qualify if it shares one of the
template's rarest words (prefix), has enough template words at all (length),
and has enough of them left from the first shared one on (position); only
blocks that pass are compared in full: the words must stand close together, and
with them those that tell a notice from similar ones.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.text import lower_ascii
from amity.session import materialize

# Phrases and the license each names.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Phrases that only name a license: they give a label, but their places don't count.
NAMES = {"mit license": "mit"}
# Openings of the standard notices of well-known licenses.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
)
# Share of a template's distinct words that a block must have.
CONTAINED = 0.9
# Within how many words a notice must stand, as a multiple of its own.
STRETCH = 1.5
# Words that a block has after its first line: the longest template's, and half
# as many for what may stand between them.
REACH = 3 * max(len(notice.split()) for _, notice in NOTICES) // 2

# Between words: every ASCII character but digits and letters.
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BETWEEN = f"[{_GAP}]+"
# At the beginning of every line that isn't empty: the line and the words after it.
_BLOCK = rf"(?md)^(?!\n)(?=([^\n]*+(?:[{_GAP}]++[^{_GAP}]++){{0,{REACH}}}+))"


def _license_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN), "")


def _needed(notice: str) -> int:
    """How many distinct words of ``notice`` a block must have."""
    return math.ceil(CONTAINED * len(set(notice.split())))


def _places(phrase: str) -> Column:
    """Where the words of ``phrase`` begin to stand consecutively in ``_low``."""
    parts = phrase.split()

    def begins(word: Column, i: Column) -> Column:
        same = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            same = same & F.coalesce(F.get(F.col("_low"), i + k) == part, F.lit(False))
        return F.when(same, i)

    return F.array_compact(F.transform("_low", begins))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` per row.

    ``n_base`` counts the places of all phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one begins
    (null without any).  ``base_labels`` come from phrases, ``labels`` from
    names and notices too.  ``score`` is 1 with a phrase or name, else the largest share of a
    notice that a block holds, or 0.  Null and empty texts have no words;
    repeated rows each get a row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    vocabulary = sorted({word for _, notice in NOTICES for word in notice.split()})
    known = F.array(*map(F.lit, vocabulary))
    mentioned = text.rlike("(?i)" + "|".join(_BETWEEN.join(p.split()) for p in [*PHRASES, *NAMES]))

    def placed_words(part: Column) -> Column:
        placed = F.transform(_license_words(F.lower(part)), lambda w, i: F.struct(w.alias("word"), i.alias("place")))
        return F.filter(placed, lambda x: F.array_contains(known, x["word"]))

    blocks = F.transform(F.regexp_extract_all(text, F.lit(_BLOCK), F.lit(1)), placed_words)
    enough = [F.size(F.array_intersect("_known", F.array(*map(F.lit, n.split())))) >= _needed(n) for _, n in NOTICES]
    named = F.array_compact(F.array(*[F.when(F.size(_places(p)) > 0, F.lit(label)) for p, label in NAMES.items()]))
    scanned = (
        documents.select("doc_id", "text")
        .withColumn("n_words", F.size(_license_words(text)).cast("bigint"))
        .withColumn("_low", F.when(mentioned, _license_words(lower_ascii(text))))
        .withColumn("_known", F.array_intersect(_license_words(F.lower(text)), known))
        .withColumn("blocks", F.when(functools.reduce(Column.__or__, enough), blocks))
        .select(
            F.monotonically_increasing_id().alias("row"),
            *["doc_id", "n_words", "blocks"],
            *[F.coalesce(_places(p), F.array().cast("array<int>")).alias(label) for p, label in PHRASES.items()],
            named.alias("named"),
        )
    )
    scanned = materialize(scanned)
    notices = _notices(scanned.select("row", "blocks"), vocabulary)
    found = notices.groupBy(F.col("row").alias("_row")).agg(F.collect_set("label").alias("_more"), F.max("share").alias("_share"))
    places = F.concat(*[F.col(f"`{label}`") for label in PHRASES.values()])
    base = F.array_compact(F.array(*[F.when(F.size(f"`{label}`") > 0, F.lit(label)) for label in PHRASES.values()]))
    joined = scanned.drop("blocks").join(materialize(found), F.col("row") == F.col("_row"), "left")
    more = F.coalesce("_more", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"),
        F.array_max(places).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(F.array_union(base, "named"), more)), ",").alias("labels"),
        F.when((F.size(places) > 0) | (F.size("named") > 0), 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"),
    )


def _telling(notice: str) -> tuple[list[str], list[str]]:
    """Words that a block must have, and must not have, not to be taken for a similar notice."""
    own, must, never = set(notice.split()), set(), set()
    for _, other in NOTICES:
        words = set(other.split())
        if words != own and len(words & own) >= _needed(notice):
            must |= own - words
            never |= words - own
    return sorted(must), sorted(never)


def _most_held() -> Column:
    """How many words of a template stand within its stretch in a block, at most; null where it isn't held."""
    own = F.filter("placed", lambda x: F.array_contains(F.concat("template_words", "never"), x["word"]))

    def held_from(first: Column, i: Column) -> Column:
        close = F.filter(F.slice(own, i + 1, F.col("stretch")), lambda y: y["place"] < first["place"] + F.col("stretch"))
        words = F.transform(close, lambda y: y["word"])
        n = F.size(F.array_intersect("template_words", words))
        told = (F.size(F.array_except("must", words)) == 0) & ~F.arrays_overlap("never", words)
        return F.when((n >= F.col("need")) & told, n)

    return F.array_max(F.transform(own, held_from))


def _notices(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``row, label, share`` for every block that holds enough of a template."""
    blocks = rows.select("row", F.posexplode("blocks").alias("block", "placed"))
    blocks = blocks.withColumn("words", F.array_distinct(F.transform("placed", lambda x: x["word"])))
    counts = blocks.select(F.explode("words").alias("word")).groupBy("word").count()
    # At most one row per template word, however many documents there are.
    frequency = {r["word"]: r["count"] for r in counts.collect()}
    ordered = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rank = {word: i + 1 for i, word in enumerate(ordered)}
    index, templates = [], []
    for number, (label, notice) in enumerate(NOTICES):
        ranks = sorted({rank[w] for w in notice.split()})
        need = _needed(notice)
        templates.append((number, label, sorted(set(notice.split())), need, math.ceil(STRETCH * len(notice.split())), *_telling(notice)))
        index += [(r, number, len(ranks) - i, need) for i, r in enumerate(ranks[: len(ranks) - need + 1])]
    spark = rows.sparkSession
    prefixes = spark.createDataFrame(index, "rank int, template int, template_left int, need int")
    least = min(template[3] for template in templates)
    order = F.array(*map(F.lit, ordered))
    ranked = blocks.where(F.size("words") >= least).select(
        "row", "placed", F.sort_array(F.transform("words", lambda w: F.array_position(order, w).cast("int"))).alias("ranks")
    )
    shared = ranked.select("row", "placed", "ranks", F.posexplode("ranks").alias("place", "rank")).join(F.broadcast(prefixes), "rank")
    enough = F.least(F.col("template_left"), F.size("ranks") - F.col("place")) >= F.col("need")
    candidates = shared.where(enough)
    names = "template int, label string, template_words array<string>, _need int, stretch int, must array<string>, never array<string>"
    full = F.broadcast(spark.createDataFrame(templates, names))
    held = candidates.join(full, "template").withColumn("held", _most_held()).where("held is not null")
    return held.select("row", "label", (F.col("held") / F.size("template_words")).alias("share"))
