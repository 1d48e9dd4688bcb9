"""A stored current-profile table that takes batches of profile lines.

Each user has one stored row, the one of its latest line.  A later line wins
whatever order batches were applied in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from amity.operators.profiles import PROFILE_COLUMNS, current_profiles
from amity.plans.keyed_table import KeyedTable

STORED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("dob", T.DateType()),
    ]
)


class ProfileTable:
    """Current profiles stored at ``path`` and updated by user id."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, STORED_SCHEMA, ["user_id"])

    def create(self) -> None:
        """Create the table empty if it does not exist yet."""
        self.table.create()

    def apply(self, parsed_lines: DataFrame, batch_id: int) -> None:
        """Store the latest accepted line per user of one batch.

        ``parsed_lines`` has the columns of ``parse_profile_lines``.
        """
        self.table.apply(current_profiles(parsed_lines, ["line_no", *PROFILE_COLUMNS]), batch_id, newest="line_no")

    def read(self) -> DataFrame:
        """The current profile of every stored user."""
        return self.table.read().select("user_id", *PROFILE_COLUMNS)
