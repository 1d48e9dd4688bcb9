"""Readers and intermediate tables."""

from __future__ import annotations

import os

from amity import queries as q
from amity import session
from amity.sources import tables


def test_text_export_numbers_every_line_in_file_order(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1\t2\n\n2\t1\r\n", newline="")
    (tmp_path / "b.txt").write_text("3\n", newline="")
    rows = [tuple(r) for r in tables.read_text_export(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert rows == [(1, "1\t2"), (2, ""), (3, "2\t1"), (4, "3")]


def test_a_line_of_any_length_is_read(spark, build_tables):
    line = "1\t" + ",".join(map(str, range(300_000)))
    assert q.parse_friend_lines(spark, build_tables([(1, line)])).selectExpr("size(friends)").first()[0] == 300_000


def test_release_removes_what_was_materialized(spark):
    df = session.materialize(spark.range(3))
    folder = os.path.dirname(df.inputFiles()[0].removeprefix("file:"))
    assert df.count() == 3 and os.path.isdir(folder.replace("///", "/"))
    session.release(spark)
    assert not os.path.exists(folder.replace("///", "/"))


def test_reading_an_export_bounds_what_one_task_holds(spark, build_tables):
    folder = build_tables([(1, "1\t2")])
    other = spark.newSession()
    other.conf.unset(session.TASK_SIZE)
    q.friend_pairs(other, folder)
    assert other.conf.get(session.TASK_SIZE) == session.TASK_BYTES
    other.conf.set(session.TASK_SIZE, "5m")
    q.friend_pairs(other, folder)
    assert other.conf.get(session.TASK_SIZE) == "5m"
