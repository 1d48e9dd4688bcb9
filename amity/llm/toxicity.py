"""Toxicity of texts, with disguised words restored first.

A disguised word is taken for a clean one that went through a noisy channel:
letters became digits or signs, were repeated, or were set apart.  A lattice
holds the letters that each character may stand for, and the Viterbi path
through it, under a model of letters counted in all documents, gives the word
back.  A classifier then judges the restored text by how its words begin, so
that it also knows inflected forms that it hasn't seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from amity.session import materialize

# Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 10_000
# Beginnings of words that it weighs: their lengths, and how many of them.
LENGTHS = range(4, 9)
MAX_BEGINNINGS = 4096
LEAST_DOCUMENTS = 2
PENALTY = 1e-5
TOXIC_FROM = 0.7

# Letters that a sign may stand for.
SIGNS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
# Log-probabilities of the channel: a sign for a letter, a letter said more often than meant.
SIGN, REPEATED = -1.0, -0.5
# Longer tokens are codes, not words.
LONGEST_WORD = 30

_SPACED = re.compile(r"(?<= )(?:[^\W_] |[@$!|+*€] ){3,}(?:[^\W_]|[@$|+*€])(?=[.,;:!?]* )")
_AROUND = ".,;:!?\"'()[]{}<>«»¿¡-_*"
_RUN = re.compile(r"(.)\1\1")
_DISGUISED = re.compile(rf"(?:[^\W\d_]|[-._{re.escape(''.join(SIGNS))}])+")
_SLOT = re.compile(r"(.)\1*")

# The letter model tells 64 classes apart: the end of a word, a-z, and all other
# letters by their code, so its size is fixed in every script.
_CLASSES = 64


def _classes() -> np.ndarray:
    """The class of every character up to U+FFFF."""
    found = np.zeros(0x10000, np.int64)
    for code in range(0x10000):
        if chr(code).isalpha():
            found[code] = code - 96 if 97 <= code <= 122 else 27 + code % 37
    return found


def letter_counts(documents: DataFrame) -> np.ndarray:
    """How often each class of letters follows each two others, in the texts of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, total = _classes(), np.zeros(_CLASSES**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                codes = np.frombuffer(f" {text.as_py() or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
                for start in range(0, len(codes), 1 << 20):  # long texts in pieces that overlap
                    a = classes[np.minimum(codes[start : start + (1 << 20) + 2], 0xFFFF)]
                    total += np.bincount((a[:-2] * _CLASSES + a[1:-1]) * _CLASSES + a[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["letters", "n"])

    found = documents.select("text").mapInArrow(count, "letters bigint, n bigint").groupBy("letters").agg(F.sum("n").alias("n"))
    counts = np.zeros(_CLASSES**3)
    for row in found.collect():  # at most one row for each three classes
        counts[row.letters] = row.n
    return counts.reshape(_CLASSES, _CLASSES, _CLASSES)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each class of letters after two others, smoothed by that after one."""
    pairs = counts.sum(0) + 0.1
    after_one = pairs / pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * after_one) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


class Decoder:
    """Restores disguised words under a letter model."""

    def __init__(self, model: np.ndarray):
        self._model, self._classes = model, _classes()

    def _class(self, letter: str) -> int:
        return int(self._classes[min(ord(letter), 0xFFFF)])

    def _options(self, run: str) -> list[tuple[str, float]]:
        """What a run of one character may stand for, with the channel's log-probability."""
        letters = [(run[0], 0.0)] if run[0].isalpha() else [(x, SIGN) for x in SIGNS.get(run[0], "")]
        once = 0.0 if len(run) == 1 else REPEATED
        options = [(x, p + once) for x, p in letters]
        if len(run) > 1:
            options += [(x * 2, p * 2 + (0.0 if len(run) == 2 else REPEATED)) for x, p in letters]
        return options or [("", 0.0)]

    def viterbi(self, token: str) -> str:
        """The likeliest word behind ``token``."""
        paths = {(0, 0): (0.0, "")}
        for run in [*(m.group() for m in _SLOT.finditer(token)), ""]:
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for letters, channel in self._options(run) if run else [(" ", 0.0)]:
                for (a, b), (score, word) in paths.items():
                    score += channel
                    for letter in letters:
                        c = self._class(letter)
                        score += float(self._model[a, b, c])
                        a, b = b, c
                    if (a, b) not in ahead or score > ahead[a, b][0]:
                        ahead[a, b] = score, word + letters
            paths = ahead
        return max(paths.values())[1].rstrip()

    def word(self, token: str) -> str:
        """The word that a lower-case token stands for; plain words and codes stay."""
        bare = token.strip(_AROUND)
        if bare.isalpha():
            return self.viterbi(bare) if _RUN.search(bare) and len(bare) <= LONGEST_WORD else bare
        token = token.rstrip(".,;:?!\"')")
        letters = sum(map(str.isalpha, token))
        disguised = len(token) <= LONGEST_WORD and 2 * letters >= len(token) - letters and _DISGUISED.fullmatch(token)
        return self.viterbi(token) if disguised else bare

    def restore(self, text: str | None) -> str:
        """``text`` in lower case with its words restored."""
        return " ".join(map(self.word, _tokens(text)))

    def distinct_words(self, text: str | None) -> set[str]:
        return set(map(self.word, set(_tokens(text))))


def _tokens(text: str | None) -> list[str]:
    """What stands between white space, in lower case; letters that are set apart are joined."""
    return _SPACED.sub(lambda m: m.group().replace(" ", ""), f" {text or ''} ".lower()).split()


def _beginnings(words: set[str]) -> set[str]:
    return {word[:n] for word in words for n in LENGTHS if n <= len(word)}


def restore_texts(documents: DataFrame) -> DataFrame:
    """``documents`` with ``restored``: the words of each text in lower case, disguised ones restored.

    Null texts have none.  An input column of this name is replaced.
    """
    rows, model = documents.drop("restored"), letter_model(letter_counts(documents))
    at = rows.columns.index("text")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            texts = [decoder.restore(text.as_py()) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "restored"])

    return rows.mapInArrow(restore, StructType([*rows.schema.fields, StructField("restored", StringType())]))


def _fitted(documents: DataFrame, labels: DataFrame, model: np.ndarray) -> tuple[float, dict[str, float]]:
    """Intercept and weight of every beginning, fitted on labelled documents."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("double").alias("label"))
    sample = materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_LABELLED))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [list(_beginnings(decoder.distinct_words(text.as_py()))) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.string()))], ["label", "beginnings"])

    described = materialize(texts.mapInArrow(describe, "label double, beginnings array<string>"))
    size, toxic = described.agg(F.count(F.lit(1)), F.sum("label")).first()
    share = ((toxic or 0) + 1) / (size + 2)
    if not toxic or toxic == size:
        return float(np.log(share / (1 - share))), {}
    # Those that tell most about toxic texts, by the likelihood ratio.
    counts = described.select("label", F.explode("beginnings").alias("beginning")).groupBy("beginning").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")
    )
    clean = F.col("n") - F.col("toxic")
    gain = F.col("toxic") * F.log(F.col("toxic") / F.col("n") / share)
    gain = gain + F.when(clean > 0, clean * F.log(clean / F.col("n") / (1 - share))).otherwise(0)
    telling = counts.where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("toxic") > share * F.col("n")))
    chosen = [r.beginning for r in telling.orderBy(gain.desc(), "beginning").limit(MAX_BEGINNINGS).collect()]
    if not chosen:
        return float(np.log(share / (1 - share))), {}
    vectors = CountVectorizerModel.from_vocabulary(chosen, inputCol="beginnings", outputCol="features")
    train = materialize(vectors.transform(described).select("label", "features"))
    fitted = LogisticRegression(regParam=PENALTY, standardization=False).fit(train)
    return float(fitted.intercept), dict(zip(chosen, map(float, fitted.coefficients)))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents``.

    ``labels`` has ``doc_id, toxic`` (1 or 0; null labels are left out).
    ``score`` is the probability that a text is toxic, by its words alone, and
    ``predicted`` is 1 from ``TOXIC_FROM`` on.  Null and empty texts have no
    words and get the score that a text without telling words has.  Repeated
    rows each get a row.  Without labels of both kinds all scores are equal.
    """
    model = letter_model(letter_counts(documents))
    intercept, weights = _fitted(documents, labels, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, first = Decoder(model), {beginning[: LENGTHS[0]] for beginning in weights}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                telling = {word for word in decoder.distinct_words(text.as_py()) if word[: LENGTHS[0]] in first}
                odds = intercept + sum(weights.get(b, 0.0) for b in sorted(_beginnings(telling)))
                scores.append(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    schema = StructType([documents.schema["doc_id"], StructField("score", DoubleType())])
    scored = documents.select("doc_id", "text").mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
