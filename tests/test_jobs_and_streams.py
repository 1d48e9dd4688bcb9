"""Two-step jobs, text inputs and outputs, and the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from amity import queries as q
from amity.sources import tables
from amity.streaming.profiles import ProfileStream
from test_profiles import PROFILE_LINES


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _feed(lines_df, source, bounds):
    for low, high in bounds:
        lines_df.where((F.col("line_no") >= low) & (F.col("line_no") < high)).write.mode("append").parquet(source)


def _stream(spark, source):
    return spark.readStream.schema(tables.LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)


def test_profile_stream_matches_batch_across_a_restart(spark, build_tables, tmp_path):
    folder = build_tables(profile=PROFILE_LINES)
    lines = tables.read_profile_lines(spark, folder)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    _feed(lines, source, [(0, 4), (4, 8)])
    ProfileStream(spark, state).start(_stream(spark, source), availableNow=True).awaitTermination()
    _feed(lines, source, [(8, 11), (11, 100)])
    job = ProfileStream(spark, state)
    job.start(_stream(spark, source), availableNow=True).awaitTermination()
    assert _rows(job.current()) == _rows(q.current_profiles(spark, folder))
    assert {r.line_no for r in job.rejected().collect()} == {1, 6, 7}
