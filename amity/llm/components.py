"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.session import materialize


def with_component(rows: DataFrame, found: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the component of ``column``, or the node itself where it has none in ``found``."""
    names = found.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
    joined = rows.join(names, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(name, F.coalesce("_component", column)).drop("_node", "_component")


def _between(links: DataFrame, found: DataFrame) -> DataFrame:
    """The links between different components of ``found``, as links of these."""
    return with_component(with_component(links, found, "node", "node"), found, "other", "other")


def _trees(edges: DataFrame) -> DataFrame:
    """``node, component``: every node under the root that its smallest neighbours lead to.

    Each pass replaces a node's parent by that one's parent, which halves the depth.
    """
    trees = materialize(edges.groupBy("node").agg(F.min("other").alias("component")))
    while True:
        parents = trees.select(F.col("node").alias("_node"))
        if trees.join(parents, F.col("component") == F.col("_node"), "left_semi").isEmpty():
            return trees
        trees = materialize(with_component(trees, trees, "component", "component"))


def components(links: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """``node, component`` for every linked node but the smallest of its component, which names it.

    ``links`` has ``node, other``, in either direction, repeated or not.
    ``found`` is what an earlier call returned; the result has its components,
    joined where ``links`` lead from one to another.

    Every pass hangs nodes under their smallest neighbour and goes on with the
    links between the trees that result.  Links only get fewer, and a hub costs
    one partial minimum per task.
    """
    if found is not None:
        links = _between(links, found)
    while True:
        ends = [F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")]
        edges = materialize(links.where("node != other").select(*ends).distinct())
        if edges.isEmpty():
            return edges.withColumnRenamed("other", "component") if found is None else found
        trees = _trees(edges)
        if found is None:
            found = trees
        else:
            found = materialize(with_component(found, trees, "component", "component").unionByName(trees))
        links = _between(edges, trees)
