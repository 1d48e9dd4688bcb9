"""Readers for the saved stage outputs of the two-step jobs.

A stopped job restarts its second step from these files instead of the
raw exports.  Both layouts are tab-separated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.text import EMPTY_LIST_TEXT


def parse_counts_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``a,b<TAB>count<TAB>ids`` lines as ``user_a, user_b, mutual_count, mutual``.

    ``No Mutual Friends`` reads as an empty list; ids keep their written order.
    """
    fields = F.split(F.col(column), "\t", -1)
    pair = F.split(F.get(fields, 0), ",", -1)
    ids = F.get(fields, 2)
    mutual = F.when(ids == F.lit(EMPTY_LIST_TEXT), F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(ids, ",", -1), lambda x: x.cast("bigint"))
    )
    return lines.select(
        F.get(pair, 0).cast("bigint").alias("user_a"),
        F.get(pair, 1).cast("bigint").alias("user_b"),
        F.get(fields, 1).cast("bigint").alias("mutual_count"),
        mutual.alias("mutual"),
    )


def read_counts_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved counts-layout stage folder."""
    return parse_counts_lines(spark.read.text(path))


def parse_averages_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``id<TAB>mean`` lines as ``user_id, avg_age``; the mean reads back exactly."""
    fields = F.split(F.col(column), "\t", -1)
    return lines.select(
        F.get(fields, 0).cast("bigint").alias("user_id"), F.get(fields, 1).cast("double").alias("avg_age")
    )


def read_averages_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved averages-layout stage folder."""
    return parse_averages_lines(spark.read.text(path))
