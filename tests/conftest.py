"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("amity-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def _lines_table(rows):
    import pyarrow as pa

    return pa.table(
        {"line_no": pa.array([r[0] for r in rows], pa.int64()), "line": pa.array([r[1] for r in rows], pa.string())}
    )


@pytest.fixture
def build_tables(tmp_path):
    """Write small input tables into a fresh folder and return its path.

    ``friend`` and ``profile`` are ``(line_no, line)`` pairs; ``lookups`` are
    ``(lookup_id, user_x, user_y, asked_at)`` tuples.
    """
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    def build(friend=(), profile=(), lookups=()):
        folder = tmp_path / f"tables-{len(list(tmp_path.iterdir()))}"
        folder.mkdir()
        pq.write_table(_lines_table(list(friend)), folder / "friend_lines.parquet")
        pq.write_table(_lines_table(list(profile)), folder / "profile_lines.parquet")
        lookups = list(lookups)
        pq.write_table(
            pa.table(
                {
                    "lookup_id": pa.array([r[0] for r in lookups], pa.int64()),
                    "user_x": pa.array([r[1] for r in lookups], pa.int64()),
                    "user_y": pa.array([r[2] for r in lookups], pa.int64()),
                    "asked_at": pa.array(
                        [r[3] if len(r) > 3 else dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) for r in lookups], pa.timestamp("us", tz="UTC")
                    ),
                }
            ),
            folder / "pair_lookups.parquet",
        )
        return str(folder)

    return build
