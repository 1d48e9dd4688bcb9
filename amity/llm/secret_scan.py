"""Secrets in texts, found through an index of trigrams.

Each rule's regular expression is turned into a Boolean query over the
trigrams that any match must contain.  Every batch of texts gets an inverted
index (trigram to texts) of the trigrams that the queries name; intersecting
and uniting its postings leaves the few texts in which a rule can match, and
only those are searched with the expression.  A rule without mandatory
trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Rule:
    """``kind`` names a match of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | re.IGNORECASE if self.any_case else re.ASCII)


# Kinds in the order in which spans that start together are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
# Public formats of well-known credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

# A query is None (any text), a trigram, or ("and" | "or", queries).
_MOST_STRINGS = 64


def _either(queries: list):
    return None if None in queries else ("or", tuple(queries))


def _both(queries: list):
    queries = [q for q in queries if q is not None]
    return ("and", tuple(queries)) if queries else None


def _holds(strings: set[str]):
    """The query for texts that hold one of ``strings``."""
    return _either([_both([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _strings(node) -> set[str] | None:
    """All strings that a part of an expression can match, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is op.BRANCH:
        found = [_sequence_strings(x) for x in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.IN and all(x[0] is op.LITERAL for x in value):
        return {chr(x[1]) for x in value}
    if kind is op.MAX_REPEAT and value[:2] == (0, 1) and (once := _sequence_strings(value[2])) is not None:
        return once | {""}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        found = _strings(node)
        if found is None or len(out) * len(found) > _MOST_STRINGS:
            return None
        out = {a + b for a in out for b in found}
    return out


def _sequence(nodes):
    """The query for a run of parts: literal stretches, and what lies between them."""
    queries, stretch = [], {""}
    for node in nodes:
        found = _strings(node)
        if found is not None and len(stretch) * len(found) <= _MOST_STRINGS:
            stretch = {a + b for a in stretch for b in found}
            continue
        queries.append(_holds(stretch))
        stretch = {""}
        kind, value = node
        if found is not None:
            stretch = found
        elif kind is op.SUBPATTERN:
            queries.append(_sequence(value[3]))
        elif kind is op.BRANCH:
            queries.append(_either([_sequence(x) for x in value[1]]))
        elif kind is op.MAX_REPEAT and value[0] > 0:
            queries.append(_sequence(value[2]))
    return _both([*queries, _holds(stretch)])


def trigram_query(pattern: str):
    """The trigrams, in lower case, that a text must hold for ``pattern`` to match; None if any text may."""

    def folded(query):
        if isinstance(query, str):
            return query.lower()
        return query and (query[0], tuple(folded(q) for q in query[1]))

    return folded(_sequence(parser.parse(pattern)))


def _trigrams(query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Postings of chosen trigrams over one batch of texts; A-Z count as a-z."""

    _FOLD = np.arange(256, dtype=np.uint8)
    _FOLD[65:91] += 32
    _PIECE = 1 << 22

    def __init__(self, trigrams: set[str]):
        self._names = sorted(t for t in trigrams if t.isascii())
        self._slot = np.zeros(1 << 24, np.uint8 if len(self._names) < 255 else np.uint16)
        for i, t in enumerate(self._names):
            a, b, c = t.encode()
            self._slot[a << 16 | b << 8 | c] = i + 1

    def postings(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each trigram, the positions of the texts that hold it, ascending."""
        _, offsets, data = texts.cast(pa.large_string()).buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)
        found = []
        for start in range(int(ends[0]), int(ends[-1]) - 2, self._PIECE):
            piece = self._FOLD[raw[start : min(start + self._PIECE + 2, int(ends[-1]))]].astype(np.uint32)
            slots = self._slot[piece[:-2] << 16 | piece[1:-1] << 8 | piece[2:]]
            at = np.flatnonzero(slots)
            text = np.searchsorted(ends, at + start, "right") - 1
            inside = at + start + 3 <= ends[text + 1]
            found.append(np.stack([slots[at][inside].astype(np.int64), text[inside]]))
        both = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        cuts = np.searchsorted(both[0], np.arange(1, len(self._names) + 2))
        return {t: both[1][cuts[i] : cuts[i + 1]] for i, t in enumerate(self._names)}


def _candidates(query, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
    if query is None:
        return np.arange(n)
    if isinstance(query, str):
        return postings.get(query, np.arange(n))
    parts = [_candidates(q, postings, n) for q in query[1]]
    out = parts[0]
    for part in parts[1:]:
        out = np.intersect1d(out, part, True) if query[0] == "and" else np.union1d(out, part)
    return out


def spans_in(text: str, rule: Rule, pattern: re.Pattern) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches long enough to count, as code points."""
    return [m.span() for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]


def scan_secrets(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, secrets``: per row the found spans ``(start, end, kind)``.

    Starts and ends count code points, the end exclusive.  Spans are ordered by
    start, then by the rule's place in ``rules``.  Rules search independently,
    so their spans may overlap.  Null and empty texts have none; repeated rows
    each get a row.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(set().union(*map(_trigrams, queries)))
        compiled = [rule.compiled() for rule in rules]
        for batch in batches:
            texts = batch.column(1).fill_null("")
            postings = index.postings(texts)
            found: dict[int, list] = {}
            for order, (rule, pattern, query) in enumerate(zip(rules, compiled, queries)):
                for i in _candidates(query, postings, len(texts)).tolist():
                    for start, end in spans_in(texts[i].as_py(), rule, pattern):
                        found.setdefault(i, []).append((start, order, end))
            rows = [
                [{"start": s, "end": e, "kind": rules[o].kind} for s, o, e in sorted(found.get(i, ()))]
                for i in range(len(texts))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["key", "secrets"])

    kind = dict(documents.dtypes)[key]
    schema = f"key {kind}, secrets array<struct<start:int,end:int,kind:string>>"
    return documents.select(key, text).mapInArrow(scan, schema).withColumnRenamed("key", key)
