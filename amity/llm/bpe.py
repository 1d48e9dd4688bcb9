"""Byte-pair encoding and decoding of whole texts.

A word is encoded by dynamic programming over its prefixes.  Every prefix
has exactly one encoding, so it is enough to store the last token of each:
an automaton over the vocabulary names the tokens that end at a position,
and the one to keep is the one that could follow the last token of the
prefix before it, that is, no merge would have joined the two across their
border.  Following the stored tokens back from the end gives the exact ids.
The work is linear in the length of a word, however long it is.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from amity.llm.cache import ByteBoundedCache

# Splits a text into chunks that the tokenizer treats independently.
_CHUNK = re.compile(r"[^ \t\n\r]+")
# Marks a word's end inside the automaton; byte-level text has no line feeds.
_END = "\n"
# Bytes that a Python worker keeps of each: encoded chunks, encoded words, and
# pairs of tokens that were compared; and the longest chunk kept.
_CACHED_BYTES = 32_000_000
_CACHED_LENGTH = 100
# Documents encoded at a time, which bounds a worker's memory.
_SLICE_ROWS = 256
# How the tokenizer splits a lower-case ASCII chunk; only letters matter here,
# as white space and control characters take the general way.
_PLAIN_CHUNK = re.compile(r"[!-~]+")
_PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordBpe:
    """A byte-pair vocabulary with word ends, read from a tokenizer's JSON text.

    Takes files whose pre-tokenizer drops white space and whose merges are in
    the order of training (no merge comes before one that makes its parts).
    """

    def __init__(self, text: str):
        import ahocorasick
        from tokenizers import Tokenizer

        spec = json.loads(text)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or model.get("dropout") or spec.get("decoder"):
            raise ValueError("the tokenizer must be plain BPE with word ends and no decoder")
        # Only the library's way to split texts is needed, not a second vocabulary.
        tokenizer = Tokenizer.from_str(json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_at = re.compile("|".join(f"({re.escape(t)})" for t in self._special) or r"(?!)")
        vocabulary = model["vocab"]
        self.tokens = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self._special.items()}

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[tuple[int, int], int] = {}
        made_at: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if whole in made_at or max(made_at.get(p, -1) for p in pair) >= rank:
                raise ValueError("merges must make each token once, after its parts")
            self._rank[pair], self._parts[whole], made_at[whole] = rank, pair, rank
        self._made_at = made_at
        self._compatible = ByteBoundedCache(_CACHED_BYTES)

        plain: dict[int, str] = {}
        self._automaton = ahocorasick.Automaton()
        for token, i in sorted(vocabulary.items(), key=lambda item: made_at.get(item[1], -1)):
            if i in self._parts:
                plain[i] = "".join(plain[p] for p in self._parts[i])
            else:
                plain[i] = token[0] + _END if len(token) > 1 else token
            if i not in self._parts or not self._joined_early(*self._parts[i]):
                self._automaton.add_word(plain[i], (i, len(plain[i])))
        self._automaton.make_automaton()
        self._cache, self._words = ByteBoundedCache(_CACHED_BYTES), ByteBoundedCache(_CACHED_BYTES)
        self._plain = _PLAIN_SPLIT in text.replace("\\\\", "\\")

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stand at one side of ``token`` while it is built,
        each with the rank of the merge that ends it."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self._parts:
                return edge
            until = self._made_at[token]
            token = self._parts[token][side]

    def _joined_early(self, left: int, right: int) -> bool:
        """Whether a merge joins the two tokens' symbols before both are complete.

        Equal merges go from left to right: at the same rank the left token's
        own merge comes first, and the right token's own merge comes last.
        """
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self._rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until and (a, b) != (left, right):
                    return True
        return False

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether no merge would join the two tokens across their border."""
        pair = (left, right)
        fits = pair not in self._rank and not self._joined_early(left, right)
        self._compatible.keep(pair, fits)
        return fits

    def _word(self, word: str) -> bytes:
        """Packed token ids of one byte-level word."""
        ids = self._words.get(word)
        if ids is None:
            ids = array("I", self._word_by_prefixes(word)).tobytes()
            if len(word) <= _CACHED_LENGTH:
                self._words.keep(word, ids)
        return ids

    def _word_by_prefixes(self, word: str) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(word) + 2)
        compatible = self._compatible
        for end, found in self._automaton.iter(word + _END):
            if last[end + 1] is None:
                before = end + 1 - found[1]
                if before:
                    left = last[before]
                    if left is None:
                        continue
                    fits = compatible.get((left[0], found[0]))
                    if not (self._can_follow(left[0], found[0]) if fits is None else fits):
                        continue
                last[end + 1] = found
        ids, at = [], len(word) + 1  # followed back from the end
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def _chunk(self, chunk: str) -> bytes:
        if self._plain and _PLAIN_CHUNK.fullmatch(chunk) and not self._special_at.search(chunk):
            return b"".join(map(self._word, _PLAIN_WORDS.findall(chunk.lower())))
        ids: list[bytes] = []
        for piece in self._special_at.split(chunk):
            if piece in self._special:
                ids.append(array("I", [self._special[piece]]).tobytes())
            elif piece:
                for word, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(piece)):
                    ids.append(self._word(word))
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        cache, out = self._cache, []
        for chunk in _CHUNK.findall(text or ""):
            ids = cache.get(chunk)
            if ids is None:
                ids = self._chunk(chunk)
                if len(chunk) <= _CACHED_LENGTH:
                    cache.keep(chunk, ids)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """The tokens of ``ids`` joined by spaces, special ones included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def _loaded(text: str) -> WordBpe:
    """The vocabulary of a tokenizer's JSON text, kept between a Python worker's tasks."""
    return WordBpe(text)


def tokenizer_text(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def n_tokens(ids: Column) -> Column:
    """How many ids a packed column holds (bigint)."""
    return (F.octet_length(ids) / 4).cast("bigint")


def _with_columns(rows: DataFrame, source: str, made: dict[str, BinaryType | StringType], path: str | None, convert) -> DataFrame:
    """``rows`` with the columns ``made``, which ``convert(vocabulary, value)`` lists for ``source``.

    The vocabulary file is read once on the driver and sent to the executors
    (a few MB, whatever the data's size).
    """
    vocabulary = rows.sparkSession.sparkContext.broadcast(tokenizer_text(path))
    rows = rows.drop(*[name for name in made if name != source])
    at, kinds = rows.columns.index(source), [pa.binary() if isinstance(k, BinaryType) else pa.string() for k in made.values()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(start, _SLICE_ROWS)
                values = zip(*[convert(bpe, x.as_py()) for x in part.column(at)])
                columns = [pa.array(column, kind) for column, kind in zip(values, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *made])

    return rows.mapInArrow(add, StructType([*rows.schema.fields, *[StructField(n, k) for n, k in made.items()]]))


def encode_documents(documents: DataFrame, path: str | None = None, text: str = "text", decoded: bool = False) -> DataFrame:
    """``documents`` with ``token_ids`` and ``n_tokens``.

    ``token_ids`` is binary: the ids as little-endian unsigned 32-bit integers.
    Null and empty texts have none.  Input columns of these names are replaced.
    With ``decoded`` the ids are decoded in the same pass, as by
    :func:`decode_documents`, so the executors hold one vocabulary, not two.
    """
    made = {"token_ids": BinaryType()}
    if decoded:
        made["decoded"] = StringType()

    def convert(bpe: WordBpe, value: str | None) -> tuple:
        ids = bpe.encode(value)
        return (ids, bpe.decode(ids)) if decoded else (ids,)

    return _with_columns(documents, text, made, path, convert).withColumn("n_tokens", n_tokens(F.col("token_ids")))


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``token_ids`` stand for; empty for null."""
    return _with_columns(encoded, "token_ids", {"decoded": StringType()}, path, lambda bpe, ids: (bpe.decode(ids),))
