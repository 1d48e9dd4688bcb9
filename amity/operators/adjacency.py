"""Adjacency lines: parse, quarantine, edges and per-user audit.

A user's list may be spread over several lines and lines repeat, so the
unit of work downstream is the *set* of directed edges ``(user_id,
friend_id)``.  Deduplication runs with a map-side partial aggregate, so a
hot account whose many lines repeat the same ids is collapsed before the
shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.parsing import (
    checked_friend_fields,
    friend_line_fields,
    is_valid_friend_line,
    parsed_friend_ids,
)

# Blocks in which an export is spread over the tasks.
LINE_BLOCKS = 4096


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", "line", friend_line_fields(F.col("line")).alias("_fields"))


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """One row per valid adjacency line: ``line_no, user_id, friends``.

    A line is valid when, after removing trailing tabs and then space, tab
    and carriage return at both ends, it has exactly two tab-separated
    fields and the friend field (trailing commas removed) is not empty.
    ``friends`` keeps the ids in line order with repeats.  A non-numeric id
    or an empty item inside a valid line fails the job.
    """
    fields = _with_fields(lines).where(is_valid_friend_line(F.col("_fields")))
    checked = fields.select("line_no", checked_friend_fields(F.col("line")).alias("_fields"))
    return checked.select(
        "line_no",
        F.get(F.col("_fields"), 0).cast("bigint").alias("user_id"),
        parsed_friend_ids(F.col("_fields")).alias("friends"),
    )


def rejected_friend_lines(lines: DataFrame) -> DataFrame:
    """The lines that yield no edges, exactly as stored: ``line_no, line``.

    Blank lines, a lone id (with or without tabs), an empty or comma-only
    friend field, and lines with three or more fields.  Together with
    :func:`parse_friend_lines` this partitions the input by ``line_no``.
    """
    fields = _with_fields(lines)
    valid = F.coalesce(is_valid_friend_line(F.col("_fields")), F.lit(False))
    return fields.where(~valid).select("line_no", "line")


def exploded_listings(parsed: DataFrame) -> DataFrame:
    """One row per list item: ``user_id, friend_id`` (repeats kept)."""
    return parsed.select("user_id", F.explode_outer("friends").alias("friend_id"))


def friend_edges(parsed: DataFrame) -> DataFrame:
    """The distinct directed edges ``user_id -> friend_id``.

    A user's lines are united, repeated ids collapse, a self-listing gives
    ``(u, u)`` and no reverse edge is added.
    """
    return exploded_listings(parsed).distinct()


def edges_of_lines(lines: DataFrame) -> DataFrame:
    """The distinct directed edges of raw ``line_no, line`` rows.

    An export may be stored in few large blocks, each of them read by one task.
    Its lines are spread first, so that all tasks parse, and the distinct edges
    that one task holds stay few however large the blocks are.
    """
    return friend_edges(parse_friend_lines(lines.repartition("line_no")))


def edges_by_user(lines: DataFrame) -> DataFrame:
    """The edges of :func:`edges_of_lines`, with each user's edges in one task.

    What is then grouped by user needs no further shuffle.  Repeats are dropped
    within each block of lines first, so a hot account's many lines stay small.
    """
    spread = lines.withColumn("block", F.col("line_no") % LINE_BLOCKS).repartition("block")
    parsed = parse_friend_lines(spread.select("line", F.col("block").alias("line_no")))
    # An inner explode would parse the lines before they are spread, to leave out empty lists.
    listed = parsed.select("line_no", "user_id", F.explode_outer("friends").alias("friend_id")).distinct()
    return listed.select("user_id", "friend_id").repartition("user_id").distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """``user_id, degree``: distinct friends each listing user names."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def friend_list_audit(parsed: DataFrame, edges: DataFrame) -> DataFrame:
    """Per user, how its valid lines depart from a clean list.

    ``valid_lines`` counts valid lines (exact repeats included), ``items``
    the list items over them, ``distinct_friends`` the distinct ids among
    them and ``self_listed`` whether one of them is the user itself.
    """
    per_line = parsed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.sum(F.size("friends")).cast("bigint").alias("items"),
        F.max(F.array_contains("friends", F.col("user_id")).cast("int")).alias("_self"),
    )
    return per_line.join(out_degrees(edges), "user_id").select(
        "user_id",
        "valid_lines",
        "items",
        F.col("degree").alias("distinct_friends"),
        (F.col("_self") == 1).alias("self_listed"),
    )
