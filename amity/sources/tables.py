"""Declared-schema readers for the input tables.

The adjacency and profile exports arrive one text line per row with the
line's position in the export (``line_no``).  They are read from Parquet
tables or from plain text files; either way the result has the same
declared schema, so nothing is inferred at run time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.operators.ranking import with_positions
from amity.session import bound_tasks

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

PAIR_LOOKUPS_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType(), False),
        T.StructField("user_x", T.LongType(), False),
        T.StructField("user_y", T.LongType(), True),
        T.StructField("asked_at", T.TimestampType(), False),
    ]
)

FRIEND_LINES = "friend_lines"
PROFILE_LINES = "profile_lines"
PAIR_LOOKUPS = "pair_lookups"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``(line_no, line)`` Parquet table with its declared schema."""
    return bound_tasks(spark).read.schema(LINES_SCHEMA).parquet(path)


def read_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adjacency export of a table folder."""
    return read_lines_table(spark, table_path(tables_dir, FRIEND_LINES))


def read_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile export of a table folder."""
    return read_lines_table(spark, table_path(tables_dir, PROFILE_LINES))


def read_pair_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair requests of a table folder."""
    return spark.read.schema(PAIR_LOOKUPS_SCHEMA).parquet(table_path(tables_dir, PAIR_LOOKUPS))


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text export into ``(line_no, line)``.

    Lines are numbered from 1 in file order, blank ones included: files by
    path, then by place in the file.  The lines are sorted by place and counted
    per partition, so no task sees more than its share.
    """
    placed = bound_tasks(spark).read.format("text").load(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = with_positions(placed, [F.col("_file"), F.col("_block"), F.col("_seq")])
    return numbered.select(F.col("position").alias("line_no"), "line")
