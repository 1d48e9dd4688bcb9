"""The tree of beginnings that conversations share.

Conversations are grouped by digests of whole blocks of turns first, each
together with all blocks before it.  Where all conversations of a group go on
with the same block, its turns are a plain chain of nodes.  Only where they go
on differently are the blocks taken apart, and then once per distinct block,
however many conversations have it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amity.session import materialize

BLOCK_TURNS = 4
# Blocks whose digests one task runs through; longer conversations are split.
SPAN_BLOCKS = 4096
# A node's name is the digest of its turns; the root has none.
ROOT = "0:0"

# A turn's digest counts its place, so a sequence is the exclusive or of its
# turns, in two independent halves of 64 bits.
_HALVES = ("x", "y")


def _name(halves: list[Column]) -> Column:
    return F.concat_ws(":", *halves)


def _both(*columns: str) -> list[Column]:
    """The exclusive or of ``columns``, by half; null counts as nothing."""
    return [reduce(Column.bitwiseXOR, [F.coalesce(f"{c}_{h}", F.lit(0)) for c in columns]) for h in _HALVES]


def _steps(turns: DataFrame) -> DataFrame:
    """``conv_id, place, block, size, turn_x, turn_y`` for every turn."""
    hashes = [F.xxhash64(F.lit(h), "place", "digest").alias(f"turn_{h}") for h in _HALVES]
    size = F.octet_length("text").cast("bigint").alias("size")
    return materialize(turns.select("conv_id", "place", F.floor(F.col("place") / BLOCK_TURNS).alias("block"), size, *hashes))


def _blocks(steps: DataFrame) -> DataFrame:
    """Every conversation's blocks, with the digests of all turns ``before_`` and up to the end (``after_``)."""
    digests = [F.bit_xor(f"turn_{h}").alias(f"own_{h}") for h in _HALVES]
    span = F.floor(F.col("block") / SPAN_BLOCKS).alias("span")
    blocks = materialize(steps.groupBy("conv_id", "block").agg(*digests).select("*", span))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = blocks.groupBy("conv_id", "span").agg(*[F.bit_xor(f"own_{h}").alias(f"own_{h}") for h in _HALVES])
    spans = spans.select("conv_id", "span", *[F.bit_xor(f"own_{h}").over(earlier).alias(f"spans_{h}") for h in _HALVES])
    running = Window.partitionBy("conv_id", "span").orderBy("block")
    blocks = blocks.select("*", *[F.bit_xor(f"own_{h}").over(running).alias(f"run_{h}") for h in _HALVES])
    blocks = blocks.join(materialize(spans.where("span > 0")), ["conv_id", "span"], "left")
    after, before = _both("run", "spans"), _both("run", "spans", "own")
    named = [c.alias(f"{n}_{h}") for n, both in (("after", after), ("before", before)) for c, h in zip(both, _HALVES)]
    return blocks.select("conv_id", "block", *named)


def _nodes(steps: DataFrame) -> DataFrame:
    """``node, parent, depth, conv_id, n_convs, size`` for every node but the root."""
    ends = [f"{n}_{h}" for n in ("before", "after") for h in _HALVES]
    distinct = _blocks(steps).groupBy("block", *ends).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    distinct = materialize(distinct.withColumn("after", _name(_both("after"))))
    # Blocks without siblings, by their own name: many blocks may share a parent.
    only = distinct.groupBy(_name(_both("before"))).agg(F.min("after").alias("after"), F.max("after").alias("_last"))
    alone = only.where("after = _last").select("after", F.lit(True).alias("alone"))
    running = Window.partitionBy("conv_id", "block").orderBy("place")
    turns = (
        distinct.join(materialize(alone), "after", "left")
        .join(steps, ["conv_id", "block"])
        .select("*", *[F.bit_xor(f"turn_{h}").over(running).alias(f"run_{h}") for h in _HALVES])
        .select(
            _name(_both("before", "run")).alias("node"),
            _name(_both("before", "run", "turn")).alias("parent"),
            (F.col("place") + 1).alias("depth"),
            *["conv_id", "n_convs", "size", "alone"],
        )
    )
    turns = materialize(turns)
    apart = turns.where("alone is null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("size").alias("size")
    )
    return turns.where("alone").drop("alone").unionByName(apart)


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``node, leaves, saved``: both summed over each node's subtree.

    ``nodes`` has ``node, up, leaves, saved``, where ``up`` is the parent, or
    null.  Every pass doubles how far down the sums reach and how far up the
    links lead.
    """
    while True:
        nodes = materialize(nodes)
        linked = nodes.where("up is not null")
        if linked.isEmpty():
            return nodes.drop("up")
        below = linked.groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved"))
        links = linked.select(F.col("node").alias("_node"), F.col("up").alias("_up"))
        nodes = (
            nodes.join(below, "node", "left")
            .join(links, F.col("up") == F.col("_node"), "left")
            .select(
                "node",
                F.col("_up").alias("up"),
                *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")],
            )
        )


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of ``conversations``, and the node at which each ends.

    ``turns`` is as :func:`amity.llm.turns.ordered_turns` gives it;
    ``conversations`` has every ``conv_id`` once, also those without turns, which
    end at the root.  Turns are equal if their role and text are.

    The first table has a row per node: ``node`` (its name), ``conv_id`` (the
    smallest of its conversations), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens``: how many bytes of text
    its subtree saves if every node's turn is stored once.  The second has
    ``conv_id, node``.  Without conversations both are empty.
    """
    steps = _steps(turns)
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("bigint").alias("depth"),
        *["conv_id", "n_convs"], F.lit(0).cast("bigint").alias("size"),
    )
    nodes = materialize(_nodes(steps).unionByName(root))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count(F.when(F.col("n_convs") == 1, 1)).alias("lone")
    )
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children", "lone"]))
    # Below a node with one conversation there is one leaf, and nothing is saved.
    shared = nodes.where("n_convs > 1").select(
        "node",
        F.col("parent").alias("up"),
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone")).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    parents = nodes.where("n_children > 0").select(F.col("node").alias("_node"), F.col("conv_id").alias("parent_conv_id"))
    tree = (
        nodes.join(_subtree_sums(shared), "node", "left")
        .join(parents, F.col("parent") == F.col("_node"), "left")
        .select(
            *["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children"],
            F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
            F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        )
    )
    last = steps.groupBy("conv_id").agg(_name([F.bit_xor(f"turn_{h}") for h in _HALVES]).alias("node"))
    ends = conversations.select("conv_id").join(last, "conv_id", "left")
    return tree, ends.select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
