"""Every query agrees with its DuckDB statement over the same tables."""

from __future__ import annotations

import os

import pytest

from amity import queries as q
from amity import sql
from oracle import compare

from test_adjacency import FRIEND_LINES
from test_profiles import PROFILE_LINES

BATCH_QUERIES = [name for name in sql.names() if hasattr(q, name)]

# Made-up requests: reversed, repeated, null, self and unknown pairs.
LOOKUPS = [(1, 2, 1), (2, 1, 2), (3, 1, None), (4, 3, 3), (5, 1, 99), (6, 7, 10)]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_small_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    ok, message = compare(getattr(q, name)(spark, folder), folder, sql.statement(name))
    assert ok, message


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_odd_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    ok, message = compare(getattr(q, name)(spark, folder), folder, sql.statement(name))
    assert ok, message


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_built_tables(spark, build_tables, name):
    folder = build_tables(FRIEND_LINES, PROFILE_LINES, LOOKUPS)
    ok, message = compare(getattr(q, name)(spark, folder), folder, sql.statement(name))
    assert ok, message
