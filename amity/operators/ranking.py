"""Orderings: bounded top-k and a distributed global ranking.

``top_k`` keeps at most ``k`` rows per partition before merging
(``TakeOrderedAndProject``), so it never sorts the whole input.
``with_positions`` numbers every row of a large input without a
single-partition window: it range-sorts, counts rows per partition and
adds each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amity.session import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``position`` 1..k (int).

    Ties beyond the limit are not added; ``order`` must be total for the
    result to be deterministic.  The numbering window sees at most ``k``
    rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    limited = df.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "*")


def with_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Every row of ``df`` with ``position`` (bigint) from 1 in ``order``.

    The sorted rows are checkpointed to the session's checkpoint folder so
    that the per-partition counts and the numbering read the same
    partitioning; only one count per partition is aggregated and broadcast.
    ``order`` must be total.
    """
    tagged = materialize(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
        )
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    row_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + row_in_partition + 1).alias("position"), *[F.col(c) for c in df.columns]
    )
    return numbered
