"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("friend_lines", "profile_lines", "pair_lookups")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """True when the rows agree as multisets (floats to 12 digits)."""
    spark_rows = [_norm(tuple(r)) for r in df.collect()]
    cols, duck = duckdb_rows(tables_dir, sql)
    duck_rows = [_norm(r) for r in duck]
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return True, f"{len(spark_rows)} rows"
    only_spark = list((a - b).elements())[:3]
    only_duck = list((b - a).elements())[:3]
    return False, f"{len(spark_rows)} vs {len(duck_rows)} rows; spark only {only_spark}; duckdb only {only_duck}"
