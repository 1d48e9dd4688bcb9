"""Cheapest repair of conversations whose turns are missing, damaged or misattributed.

A conversation should be empty, or go user, assistant, user, assistant, after
at most one system turn.  Each turn becomes one symbol for its role and fault.
Pairs of symbols that recur in all conversations are replaced by new symbols
(Re-Pair), and every such rule gets one matrix: the cheapest edits that lead
from any state of the pattern to any other.  A rule's matrix is the min-plus
product of those of its parts, so what recurs is worked out once, and a
conversation is the product of the few symbols that are left of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.rope import EMPTY, Rope, leaf
from amity.llm.text import NOT_SPACE
from amity.session import materialize

# What edits cost.  A truncated turn that stays costs one more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Rules of the grammar at most: it is sent to every task.  Turns that no rule
# covers are taken one by one.
MAX_RULES = 512
# A pair of symbols gets a rule if it occurs this often, as a share of the pairs that
# there are at first; rarer ones would take more passes than they save.
LEAST_SHARE = 0.002
# Turns in one row while pairs are counted.
SEGMENT_TURNS = 1024

# Symbols by the first letter of a turn's role (system, user, assistant, other):
# a sound turn, a truncated one, and one that must go.
SOUND, CUT, GONE = "suao", "SUAO", "1234"
_FIRST_RULE = 0x100

# Places in the pattern: at the start, after system, after user, after assistant.
STATES, ENDS = range(4), (0, 3)
_ROLE_STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
# Edits as letters: delete, insert user or assistant, keep, rerole to user or
# assistant.  Their order is that of the words' initials.
EDITS = "DIJKRS"

Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _better(matrix: Matrix, at: tuple[int, int], cost: int, edits: Rope) -> None:
    """Enter edits that are cheaper than those in ``matrix``, or as cheap and first in order."""
    known = matrix.get(at)
    if known is None or cost < known[0] or (cost == known[0] and edits < known[1]):
        matrix[at] = cost, edits


def _product(left: Matrix, right: Matrix) -> Matrix:
    out: Matrix = {}
    for (start, middle), (cost, edits) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, then = right[middle, end]
                _better(out, (start, end), cost + more, edits + then)
    return out


def _steps(user: str, assistant: str, cost: int) -> Matrix:
    """One edit that makes a user or an assistant turn."""
    found = {(i, j): (cost, leaf(user)) for i, j in _ROLE_STEPS["u"].items()}
    return found | {(i, j): (cost, leaf(assistant)) for i, j in _ROLE_STEPS["a"].items()}


def _insertions() -> Matrix:
    """Any number of turns put in at one place."""
    none = {(i, i): (0, EMPTY) for i in STATES}
    return reduce(_product, [none | _steps("I", "J", INSERT)] * 3)


def _turn(symbol: str) -> Matrix:
    """One turn of a conversation, with what is put in before it."""
    row: Matrix = {(i, i): (DELETE, leaf("D")) for i in STATES}
    if symbol not in GONE:
        extra = TRUNCATED if symbol in CUT else 0
        for at, (cost, edits) in _steps("R", "S", REROLE + extra).items():
            _better(row, at, cost, edits)
        for i, j in _ROLE_STEPS[symbol.lower()].items():
            _better(row, (i, j), extra, leaf("K"))
    return _product(_insertions(), row)


class Grammar:
    """Rules ``(pair, symbol)`` in the order in which they were made, with a matrix each."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self._matrices = {s: _turn(s) for s in SOUND + CUT + GONE}
        for pair, symbol in rules:
            self._matrices[symbol] = _product(self._matrices[pair[0]], self._matrices[pair[1]])
        self._last = _insertions()
        self.repaired = lru_cache(maxsize=10_000)(self._repaired)

    def _repaired(self, turns: str) -> tuple[int, str]:
        """Cost and letters of the cheapest edits, the first in order of several."""
        for pair, symbol in self.rules:
            turns = turns.replace(pair, symbol)
        parts = [self._matrices[symbol] for symbol in turns]
        while len(parts) > 1:  # neighbours first, so that ropes stay shallow
            odd = parts[-1:] if len(parts) % 2 else []
            parts = [_product(a, b) for a, b in zip(parts[::2], parts[1::2])] + odd
        whole = reduce(_product, [*parts, self._last])
        best: Matrix = {}
        for end in ENDS:
            if (0, end) in whole:
                _better(best, (0, 0), *whole[0, end])
        cost, edits = best[0, 0]
        return cost, str(edits)


def _rules(segments: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair rules for all ``segments``: pairs of symbols that recur.

    Equal sequences are counted together.  A pass takes the most frequent pairs
    that share no symbol, so that their order doesn't matter.
    """
    packed = materialize(segments.groupBy("turns").agg(F.count(F.lit(1)).alias("n")))
    rules: list[tuple[str, str]] = []
    least = 0.0
    while len(rules) < MAX_RULES:
        starts = F.sequence(F.lit(1), F.char_length("turns") - 1)
        pairs = packed.where(F.char_length("turns") > 1).select(
            "n", F.explode(F.transform(starts, lambda i: F.substring("turns", i, F.lit(2)))).alias("pair")
        )
        counted = pairs.groupBy("pair").agg(F.sum("n").alias("times"))
        # At most one row per pair of symbols, and these are bounded.
        most = counted.orderBy(F.desc("times"), "pair").limit(MAX_RULES).collect()
        least = least or max(10, LEAST_SHARE * sum(row.times for row in most))
        found, taken = [], set()
        for row in most:
            if row.times >= least and not taken & set(row.pair):
                taken |= set(row.pair)
                found.append((row.pair, chr(_FIRST_RULE + len(rules) + len(found))))
        found = found[: MAX_RULES - len(rules)]
        if not found:
            break
        rules += found
        turns = reduce(lambda c, rule: F.replace(c, F.lit(rule[0]), F.lit(rule[1])), found, F.col("turns"))
        packed = materialize(packed.groupBy(turns.alias("turns")).agg(F.sum("n").alias("n")))
    return rules


def _flagged(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn, fault, symbol`` for every turn."""
    ends = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), F.lit(1))
    initial = F.left("role", F.lit(1))
    small = materialize(
        turns.select(
            *["conv_id", "place", "turn", "digest"],
            F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4).alias("initial"),
            (~F.col("text").rlike(NOT_SPACE)).alias("blank"),
            (~ends.isin(".", "!", "?")).alias("cut"),
        )
    )
    repeated = small.groupBy("conv_id", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("cut"), "truncated")
    symbols = F.when(fault.isNull(), F.lit(SOUND)).when(fault == "truncated", F.lit(CUT)).otherwise(F.lit(GONE))
    return small.join(repeated, ["conv_id", "digest"], "left").select(
        "conv_id", "place", "turn", fault.alias("fault"), F.substring(symbols, F.col("initial"), F.lit(1)).alias("symbol")
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns``, as :func:`amity.llm.turns.ordered_turns` gives them.

    ``conv_id``; ``gaps`` (missing turn numbers between the first and the last);
    ``blank, duplicate, truncated`` (turns by their first fault: no word, role
    and text of an earlier turn, no end of a sentence); ``illegal`` (neighbours
    whose roles can't follow each other); ``cost``; ``edits``, one letter of
    ``EDITS`` each.  Blank and repeated turns go; others may go, stay or change
    their role, and turns may be put in.  Of equally cheap repairs the first in
    alphabetical order is taken.
    """
    flagged = materialize(_flagged(turns))
    faults = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    counts = flagged.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *faults)
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("place", "symbol"))), lambda x: x["symbol"])
    segment = F.floor(F.col("place") / SEGMENT_TURNS).alias("segment")
    segments = materialize(flagged.groupBy("conv_id", segment).agg(F.array_join(in_order, "").alias("turns")))
    rules = _rules(segments)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = _grammar(tuple(rules))
        conv, parts = None, []
        for batch in batches:
            found = []
            for conv_id, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conv_id != conv and parts:
                    found.append((conv, "".join(parts)))
                    parts = []
                conv = conv_id
                parts.append(part)
            yield _repairs(grammar, found)
        yield _repairs(grammar, [(conv, "".join(parts))] if parts else [])

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment").select("conv_id", "turns")
    repairs = ordered.mapInArrow(repair, "conv_id bigint, illegal bigint, cost bigint, edits string")
    return counts.join(repairs, "conv_id")


@lru_cache(maxsize=2)
def _grammar(rules: tuple[tuple[str, str], ...]) -> Grammar:
    return Grammar(list(rules))


_INITIALS = str.maketrans(CUT + GONE, SOUND * 2)


def _repairs(grammar: Grammar, conversations: list[tuple[int, str]]) -> pa.RecordBatch:
    rows = []
    for conv_id, turns in conversations:
        roles = turns.translate(_INITIALS)
        illegal = len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au")))
        rows.append((conv_id, illegal, *grammar.repaired(turns)))
    columns = zip(*rows) if rows else [[]] * 4
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "illegal", "cost", "edits"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, step, role, text``: what ``plans`` make of ``turns``, in that order.

    A turn that is put in has an empty text and the place of the turn after it.
    """
    # The edits before and at each turn; those after the last turn stand alone.
    pieces = F.regexp_extract_all("edits", F.lit("[IJ]*+[DKRS]|[IJ]++"), F.lit(0))
    edits = plans.select("conv_id", F.posexplode(pieces).alias("place", "piece"))
    single = edits.select("conv_id", F.col("place").cast("bigint").alias("place"), F.posexplode(F.split("piece", "")).alias("step", "edit"))
    joined = single.where("edit != 'D'").join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    role = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text"))
    return joined.select("conv_id", "place", "step", role.alias("role"), text.alias("text"))


def audit(edits: Column) -> Column:
    """The initials of the edits: Delete, Insert, Keep and Rerole."""
    return F.translate(edits, "JS", "IR")
