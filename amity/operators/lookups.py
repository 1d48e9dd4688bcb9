"""Answers for the pairs people asked about.

Requests are normalised to ``(least, greatest)`` and deduplicated, then the
pair table is cut to the requested pairs *before* any intersection, so the
work follows the number of requests rather than the size of the graph.
The answer for a pair depends only on its two users' lists, so this equals
filtering the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _complete(lookups: DataFrame) -> DataFrame:
    """Requests that name two users, with ``user_a`` the smaller and ``user_b`` the larger id."""
    complete = lookups.where(F.col("user_x").isNotNull() & F.col("user_y").isNotNull())
    return complete.withColumns({"user_a": F.least("user_x", "user_y"), "user_b": F.greatest("user_x", "user_y")})


def requested_pairs(lookups: DataFrame) -> DataFrame:
    """Distinct ``user_a, user_b`` of complete requests, smaller id first."""
    return _complete(lookups).select("user_a", "user_b").distinct()


def request_history(lookups: DataFrame) -> DataFrame:
    """``user_a, user_b, requests, first_asked, last_asked`` per pair asked about.

    Requests arrive late, so their time decides, not their number.
    """
    return _complete(lookups).groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("requests"), F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked")
    )
