"""Friend pairs and per-user link counts.

A pair is keyed by ``(least, greatest)`` of its two ids.  Counting the
edges behind each key in one grouped aggregation tells whether the
friendship is returned; no self-join of the edge table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.ranking import top_k


def _pair_keys(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
        "user_id",
    )


def friend_pairs(edges: DataFrame) -> DataFrame:
    """Every unordered pair joined by an edge in either direction.

    ``reciprocal`` is true when both directions are edges; a self pair
    ``(u, u)`` has one edge only, as edges are distinct, and is never reciprocal.
    A condition on the count alone stays above the shuffle, so that all branches
    that read the pairs can share it.
    """
    grouped = _pair_keys(edges).groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("_edges"))
    return grouped.select(
        "user_a",
        "user_b",
        (F.col("_edges") == 2).alias("reciprocal"),
    )


def friend_links(pairs: DataFrame) -> DataFrame:
    """``user_id, friend_id``: every friendship of two different users, once from each side."""
    ends = [F.struct(F.col(a).alias("user_id"), F.col(b).alias("friend_id")) for a, b in (("user_a", "user_b"), ("user_b", "user_a"))]
    return pairs.where("user_a != user_b").select(F.inline(F.array(*ends)))


def graph_users(edges: DataFrame) -> DataFrame:
    """``user_id``: every id that lists or is listed, once."""
    return edges.select(F.explode(F.array("user_id", "friend_id")).alias("user_id")).distinct()


def one_sided_friendships(edges: DataFrame) -> DataFrame:
    """Listings that are not returned: ``lister`` lists ``listed`` only."""
    grouped = _pair_keys(edges).groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("_edges"), F.min("user_id").alias("lister")
    )
    one_sided = grouped.where((F.col("_edges") == 1) & (F.col("user_a") != F.col("user_b")))
    return one_sided.select(
        "lister",
        F.when(F.col("lister") == F.col("user_a"), F.col("user_b")).otherwise(F.col("user_a")).alias("listed"),
    )


def friend_counts(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per id seen in the edges: ``listed``, ``listed_by`` and ``reciprocal``.

    Built as one union of unit contributions and a single grouped sum, so
    every count is pre-aggregated on the map side before the shuffle.
    """
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    as_lister = edges.select(F.col("user_id"), one.alias("l"), zero.alias("b"), zero.alias("r"))
    as_listed = edges.select(F.col("friend_id").alias("user_id"), zero.alias("l"), one.alias("b"), zero.alias("r"))
    returned = pairs.where("reciprocal").select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    as_mutual = returned.select("user_id", zero.alias("l"), zero.alias("b"), one.alias("r"))
    units = as_lister.unionByName(as_listed).unionByName(as_mutual)
    return units.groupBy("user_id").agg(
        F.sum("l").alias("listed"), F.sum("b").alias("listed_by"), F.sum("r").alias("reciprocal")
    )


def listed_counts(edges: DataFrame) -> DataFrame:
    """``user_id, listed`` for every id seen in the edges, zeros kept."""
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    units = edges.select("user_id", one.alias("l")).unionByName(
        edges.select(F.col("friend_id").alias("user_id"), zero.alias("l"))
    )
    return units.groupBy("user_id").agg(F.sum("l").alias("listed"))


def most_connected_users(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids listing the most distinct friends, ties by smaller id."""
    ranked = top_k(listed_counts(edges), [F.col("listed").desc(), F.col("user_id").asc()], k)
    return ranked.select("position", "user_id", "listed")


def friends_missing_profiles(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ids in the graph without a current profile, with ``listed_by``.

    ``listed_by`` counts distinct other users with an edge to the id.
    """
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    units = edges.select("user_id", zero.alias("n")).unionByName(
        edges.select(
            F.col("friend_id").alias("user_id"),
            F.when(F.col("user_id") != F.col("friend_id"), one).otherwise(zero).alias("n"),
        )
    )
    graph_ids = units.groupBy("user_id").agg(F.sum("n").alias("listed_by"))
    return graph_ids.join(profiles.select("user_id"), "user_id", "left_anti")
