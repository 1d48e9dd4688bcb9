"""Rows in order within their group, for groups of any size.

Rows are sorted over all tasks at once, so a group with very many rows is
spread over several tasks, and none has to hold it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from amity.session import materialize

# Characters of joined text that one row holds at most, or one text if it is longer.
PIECE_CHARS = 1_000_000


def _sorted(rows: DataFrame, *order: str | Column) -> DataFrame:
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _numbered(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``: each row's number in its conversation, from 0.

    Turns are taken by ``turn``, null first, then by ``digest``, so equal rows
    are neighbours.  Rows without ``conv_id`` belong to no conversation and are
    left out.  The result is written once.
    """
    at = turns.columns.index("conv_id")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            size, ids = batch.num_rows, batch.column(at).to_numpy(zero_copy_only=False)
            if not size:
                continue
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            lengths = np.diff(np.append(starts, size))
            places = np.arange(size) - np.repeat(starts, lengths)
            if ids[0] == last:
                places[: lengths[0]] += seen
            last, seen = ids[-1], int(places[-1]) + 1
            columns = [*batch.columns, pa.array(places, pa.int64()), pa.array(np.full(size, task))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "place", "_task"])

    schema = StructType([*turns.schema.fields, StructField("place", LongType()), StructField("_task", LongType())])
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    counted = materialize(_sorted(turns.where("conv_id is not null"), *order).mapInArrow(number, schema))
    # A task goes on with at most one conversation of the tasks before it.
    before = Window.partitionBy("conv_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy("conv_id", "_task").agg(F.count(F.lit(1)).alias("_n"))
    earlier = sizes.withColumn("_earlier", F.sum("_n").over(before)).where("_earlier > 0").drop("_n")
    joined = counted.join(F.broadcast(materialize(earlier)), ["conv_id", "_task"], "left")
    return joined.select(*turns.columns, (F.col("place") + F.coalesce("_earlier", F.lit(0))).alias("place"))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, turn, role, text, digest``: the turns of each conversation, numbered from 0.

    Null roles and texts become empty.  Rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    return _numbered(rows.withColumn("digest", digest))


def joined_sha256(rows: DataFrame, keys: Sequence[str], order: Sequence[str], text: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``: the digest (lowercase hex) of each group's texts, joined in ``order``.

    No text may be null.  A group that lies within one task is digested there.
    Others leave joined pieces, which one task then reads in turn.
    """
    n = len(keys)
    fields = [StructField("piece_no", LongType()), StructField("piece", StringType()), StructField("sha256", StringType())]
    schema = StructType([*[rows.schema[k] for k in keys], *fields])
    types = to_arrow_schema(schema)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
        values = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        return itertools.groupby(values, lambda row: row[:n])

    def batched(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in found:
            held.append(row)
            size += 100 + len(row[n + 1] or "")
            if size > PIECE_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.types)], schema=types)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.types)], schema=types)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Digests of groups that begin and end in this task, and pieces of the others."""
        number, waiting, cut = TaskContext.get().partitionId() << 32, None, True
        for key, group in groups(batches):
            if waiting:  # another group follows, so it has ended
                yield (*waiting[0], None, None, hashlib.sha256(waiting[1].encode()).hexdigest())
            parts, size = [], 0
            for row in group:
                if size > PIECE_CHARS:
                    yield (*key, number, separator.join(parts), None)
                    number, parts, size, cut = number + 1, [], 0, True
                parts.append(row[n])
                size += len(row[n])
            waiting = None if cut else (key, separator.join(parts))
            if cut:
                yield (*key, number, separator.join(parts), None)
                number, cut = number + 1, False
        if waiting:
            yield (*waiting[0], number, waiting[1], None)

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, group in groups(batches):
            whole = hashlib.sha256(next(group)[n + 1].encode())
            for row in group:
                whole.update((separator + row[n + 1]).encode())
            yield (*key, None, None, whole.hexdigest())

    lines = _sorted(rows.select(*keys, *order, F.col(text).alias("_text")), *keys, *order).select(*keys, "_text")
    found = materialize(lines.mapInArrow(lambda batches: batched(digested(batches)), schema))
    pieces = found.where("sha256 is null").repartition(*keys).sortWithinPartitions(*keys, "piece_no")
    whole = pieces.mapInArrow(lambda batches: batched(combined(batches)), schema)
    return found.where("sha256 is not null").unionByName(whole).select(*keys, "sha256")
