"""Repair and shared beginnings of made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from plain_conversations import repaired, shared_beginnings
from pyspark.sql import functions as F

from amity.llm import conversation_repair, prefix_tree, turns
from amity.llm.rope import Rope

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def made_up(seed, conversations=60, longest=12, roles=("user", "assistant", "system", "User", ""), texts=("Yes.", "No", " ", "Why?", "A b")):
    """Random turns with missing, repeated and null numbers; the last column's name clashes with a result's."""
    draw = random.Random(seed)
    rows = []
    for conv_id in range(conversations):
        for turn in range(draw.randrange(longest)):
            role = draw.choice(roles) if draw.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = draw.choice(texts) if draw.random() < 0.4 else f"Text {draw.randrange(9)}."
            rows.append((conv_id, None if draw.random() < 0.05 else turn + draw.randrange(2), role, text, "x"))
    return rows


def in_order(ordered):
    found = defaultdict(list)
    for row in ordered.orderBy("conv_id", "place").collect():
        assert row.place == len(found[row.conv_id])
        found[row.conv_id].append((row.turn, row.role, row.text))
    return found


@pytest.mark.parametrize("segment", [1024, 3])
def test_repairs_are_the_cheapest_and_first(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT_TURNS", segment)
    rows = [*made_up(1), *[(99, t, "user", f"Line {t}.", "x") for t in range(150)], (None, 1, "user", "Lost.", "x"), (98, None, None, None, None)]
    ordered = turns.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    plans = conversation_repair.plan_repairs(ordered)
    lines = defaultdict(tuple)
    for row in conversation_repair.repaired_turns(ordered, plans).orderBy("conv_id", "place", "step").collect():
        lines[row.conv_id] += (f"{row.role}:{row.text}",)
    found = {r.conv_id: r for r in plans.withColumn("audit", conversation_repair.audit(F.col("edits"))).collect()}
    expected = {conv_id: repaired(t) for conv_id, t in in_order(ordered).items()}
    assert set(found) == set(expected) and 98 in found and None not in found
    for conv_id, want in expected.items():
        r = found[conv_id]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, lines[conv_id]) == want


@pytest.mark.parametrize("span", [4096, 2])
def test_shared_beginnings_equal_a_plain_tree(spark, monkeypatch, span):
    monkeypatch.setattr(prefix_tree, "SPAN_BLOCKS", span)
    draw = random.Random(2)
    talks = {c: tuple((("user", "assistant")[i % 2], draw.choice("éa")) for i in range(draw.randrange(14))) for c in range(80)}
    long = tuple(("user", f"L{i}") for i in range(50))
    talks |= {c: long[: 50 - c % 3] for c in range(100, 110)}
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    tree, ends = prefix_tree.prefix_tree(turns.ordered_turns(spark.createDataFrame(rows, SCHEMA)), ids)
    at = defaultdict(list)
    for row in ends.orderBy("conv_id").collect():
        at[row.node].append(str(row.conv_id))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = [(*[r[n] for n in names], ",".join(at[r.node])) for r in tree.collect()]
    assert len(found) == len(set(found)) and set(found) == shared_beginnings(talks)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    ordered = turns.ordered_turns(none)
    assert conversation_repair.plan_repairs(ordered).collect() == []
    tree, ends = prefix_tree.prefix_tree(ordered, none.select("conv_id"))
    assert tree.collect() == [] and ends.collect() == []


def test_numbers_go_on_over_tasks(spark):
    rows = [(c, t, "user", str(t), "x") for c in (1, 2) for t in range(500)]
    spread = spark.createDataFrame(rows, SCHEMA).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = in_order(turns.ordered_turns(spread))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all([t for t, _, _ in found[c]] == list(range(500)) for c in (1, 2))


@pytest.mark.parametrize("piece", [1_000_000, 20])
def test_digests_of_joined_texts(spark, monkeypatch, piece):
    monkeypatch.setattr(turns, "PIECE_CHARS", piece)
    texts = {k: [f"é{k}-{i}" * (i % 4) for i in range(1 + 40 * (k % 3))] for k in range(30)}
    rows = spark.createDataFrame([(k, i, t) for k, ts in texts.items() for i, t in enumerate(ts)], "k long, i long, t string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = turns.joined_sha256(rows, ["k"], ["i"], "t", ",").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 30 and all(r.sha256 == hashlib.sha256(",".join(texts[r.k]).encode()).hexdigest() for r in found)


def test_ropes_compare_like_strings():
    draw = random.Random(3)
    for _ in range(300):
        pairs = [("", Rope("")), ("", Rope(""))]
        for _ in range(draw.randrange(1, 8)):
            part = draw.choice("DK") * draw.randrange(90)
            pairs = [(text + part, rope + Rope(part)) if draw.random() < 0.9 else (part + text, Rope(part) + rope) for text, rope in pairs]
        (a, x), (b, y) = pairs
        assert str(x) == a and str(y) == b and (x < y) == (a < b)
