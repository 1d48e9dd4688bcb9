"""Keep the current-profile table up to date as profile lines arrive.

Each micro-batch quarantines its unusable lines and stores its accepted
lines in a :class:`~amity.plans.profile_table.ProfileTable`, both keyed by
the batch id so that a batch replayed after a restart overwrites its own
output.  The stream's checkpoint records which lines were processed, so a
restart neither skips nor repeats a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amity.operators.profiles import parse_profile_lines, rejected_profile_lines
from amity.plans.profile_table import ProfileTable
from amity.sources.tables import LINES_SCHEMA


class ProfileStream:
    """State of a profile-upsert stream under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.table = ProfileTable(spark, os.path.join(state_dir, "profiles"))
        self.quarantine = os.path.join(state_dir, "rejected")
        self.checkpoint = os.path.join(state_dir, "checkpoint")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``(line_no, line)`` rows."""
        (
            rejected_profile_lines(lines)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.quarantine)
        )
        self.table.apply(parse_profile_lines(lines), batch_id)

    def start(self, lines_stream: DataFrame, **trigger) -> StreamingQuery:
        """Start consuming a streaming ``(line_no, line)`` DataFrame."""
        self.table.create()
        writer = lines_stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def current(self) -> DataFrame:
        """The maintained current-profile table."""
        return self.table.read()

    def rejected(self) -> DataFrame:
        return self.spark.read.schema(LINES_SCHEMA).parquet(self.quarantine)
