"""Adjacency lines: parsing, quarantine, edges and the list audit."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from amity import queries as q
from amity.operators import adjacency
from amity.sources import tables

# Made-up adjacency lines covering the awkward cases of a real export.
FRIEND_LINES = [
    (1, "1\t2,3,4"),
    (2, "2\t1,3,"),  # trailing comma
    (3, ""),  # blank
    (4, "5"),  # lone id
    (5, "6\t\t"),  # lone id with trailing tabs
    (6, "7\t,,"),  # only commas
    (7, "8\t1\textra"),  # three fields
    (8, " 3\t1,2,3\r"),  # spaces, self-listing, carriage return
    (9, "007\t0010,1,1"),  # leading zeros, repeat
    (10, "1\t5,2"),  # second line of user 1
    (11, "4\t1\t\t"),  # trailing tabs after a valid list
]


def test_parse_keeps_order_repeats_and_self(spark, build_tables):
    folder = build_tables(FRIEND_LINES)
    rows = {r.line_no: (r.user_id, list(r.friends)) for r in q.parse_friend_lines(spark, folder).collect()}
    assert rows == {
        1: (1, [2, 3, 4]),
        2: (2, [1, 3]),
        8: (3, [1, 2, 3]),
        9: (7, [10, 1, 1]),
        10: (1, [5, 2]),
        11: (4, [1]),
    }


def test_rejected_lines_are_the_rest_as_stored(spark, build_tables):
    folder = build_tables(FRIEND_LINES)
    rejected = {r.line_no: r.line for r in q.rejected_friend_lines(spark, folder).collect()}
    assert rejected == {3: "", 4: "5", 5: "6\t\t", 6: "7\t,,", 7: "8\t1\textra"}
    parsed = {r.line_no for r in q.parse_friend_lines(spark, folder).collect()}
    assert parsed.isdisjoint(rejected) and parsed | set(rejected) == {n for n, _ in FRIEND_LINES}


def test_edges_merge_lines_and_repeats(spark, build_tables):
    folder = build_tables(FRIEND_LINES)
    edges = {(r.user_id, r.friend_id) for r in q.friend_edges(spark, folder).collect()}
    assert edges == {
        (1, 2), (1, 3), (1, 4), (1, 5),
        (2, 1), (2, 3),
        (3, 1), (3, 2), (3, 3),
        (7, 10), (7, 1),
        (4, 1),
    }
    assert q.friend_edges(spark, folder).count() == len(edges)


def test_malformed_id_in_a_valid_line_fails_the_job(spark, build_tables):
    folder = build_tables([(1, "1\t2,x,3")])
    with pytest.raises(PySparkException):
        q.parse_friend_lines(spark, folder).collect()
    folder = build_tables([(1, "1\t2,,3")])
    with pytest.raises(PySparkException):
        q.friend_edges(spark, folder).collect()


def test_audit_counts_lines_items_and_self(spark, build_tables):
    folder = build_tables(FRIEND_LINES)
    audit = {r.user_id: r.asDict() for r in q.friend_list_audit(spark, folder).collect()}
    assert audit[1]["valid_lines"] == 2 and audit[1]["distinct_friends"] == 4
    assert audit[7]["items"] == 3 and audit[7]["distinct_friends"] == 2
    assert audit[3]["self_listed"] is True and audit[1]["self_listed"] is False


def test_lines_of_one_block_are_parsed_by_many_tasks(spark, build_tables):
    folder = build_tables([(i, f"{i}\t{i + 1},{i + 2}") for i in range(400)])
    lines = tables.read_friend_lines(spark, folder).coalesce(1)
    with_tasks = adjacency.edges_of_lines(lines)
    assert {tuple(r) for r in with_tasks.collect()} == {(i, i + n) for i in range(400) for n in (1, 2)}
    plan = with_tasks._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(line_no" in plan


def test_edges_of_a_user_lie_in_one_task(spark, build_tables):
    many = [(i, f"1\t{i % 7},{i % 5}") for i in range(300)]
    folder = build_tables(many + [(300 + i, f"{i}\t{i + 1},1,{i + 1}") for i in range(2, 60)] + [(400, "9\t")])
    lines = tables.read_friend_lines(spark, folder)
    edges = adjacency.edges_by_user(lines)
    assert sorted(map(tuple, edges.collect())) == sorted(map(tuple, adjacency.edges_of_lines(lines).collect()))
    places = edges.select("user_id", F.spark_partition_id()).distinct()
    assert places.count() == edges.select("user_id").distinct().count()
