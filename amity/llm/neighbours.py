"""Nearest vectors by cosine, through a forest of hash prefixes.

The vectors are dealt into segments.  Each segment keeps several trees: a
tree hashes every vector to a string of 64 signs against random planes and
holds the strings as one sorted array, in which all vectors that share a
prefix with a query lie side by side.  A query descends in all trees to the
longest prefixes that still give enough candidates, then ascends in all trees
together, taking in shorter prefixes, until a vector nearer than the worst
one found would be missed only rarely.  Segments answer independently and
their best are merged, so a crowd of equal vectors is spread like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amity.session import materialize

TREES = 8
BITS = 64
# Vectors in a segment and queries that a task answers over it.
SEGMENT_VECTORS = 2048
BLOCK_QUERIES = 2048
# Chance of finding a vector as near as the worst of the k best so far.
CERTAINTY = 0.97
# Candidates per wanted neighbour before the ascent is planned.
FIRST_CANDIDATES = 16


class PrefixForest:
    """Sorted hash strings of some vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self._planes = np.random.default_rng(seed).standard_normal((TREES, vectors.shape[1], BITS))
        hashes = self._hashes(vectors)
        self._order = np.argsort(hashes, axis=1, kind="stable")
        self._sorted = np.take_along_axis(hashes, self._order, 1)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ planes) > 0) @ weights for planes in self._planes])

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end position of every prefix length's vectors: [length, tree, query]."""
        hashes = self._hashes(queries)
        low = np.zeros((BITS + 1, TREES, len(queries)), np.int64)
        high = np.full_like(low, self._sorted.shape[1])
        for length in range(1, BITS + 1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            for tree in range(TREES):
                low[length, tree] = np.searchsorted(self._sorted[tree], hashes[tree] & ~rest, "left")
                high[length, tree] = np.searchsorted(self._sorted[tree], hashes[tree] | rest, "right")
        return low, high

    def within(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The distinct vectors in one range of each tree, ascending."""
        found = np.zeros(self._sorted.shape[1], bool)
        for order, a, b in zip(self._order, low, high):
            found[order[a:b]] = True
        return np.flatnonzero(found)


def _prefix_length(cosine: float) -> int:
    """The longest prefix that a vector of this cosine shares in some tree with ``CERTAINTY``."""
    agree = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    lengths = np.arange(BITS + 1)
    return int(lengths[1 - (1 - agree**lengths) ** TREES >= CERTAINTY].max())


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query up to ``k`` vectors: ``(query, vector, cosine)`` by falling cosine, then id."""
    forest = PrefixForest(vectors)
    low, high = forest.ranges(queries)
    enough = (high - low).sum(1) >= FIRST_CANDIDATES * k
    norms, query_norms = np.sqrt((vectors**2).sum(1)), np.sqrt((queries**2).sum(1))
    for q, query in enumerate(queries):
        length = int(np.flatnonzero(enough[:, q]).max(initial=0))
        while True:
            near = forest.within(low[length, :, q], high[length, :, q])
            near = near[ids[near] != query_ids[q]]
            cosines = (vectors[near] * query).sum(1) / (norms[near] * query_norms[q])
            best = np.lexsort((ids[near], -cosines))[:k]
            needed = _prefix_length(cosines[best[-1]]) if len(best) == k else 0
            if needed >= length:
                break
            length = needed
        for i in best:
            yield query_ids[q], ids[near[i]], cosines[i]


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with an id, only finite numbers and a length above zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sized = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    return sized.where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` nearest vectors of each query, itself excepted.

    Both inputs have ``vec_id, embedding``.  ``score`` is the cosine in double
    precision; equal scores go to the smaller id.  Vectors that are null, zero
    or hold null or non-finite numbers take no part, and only vectors of equal
    dimension are compared.  Repeated rows count once.
    """
    base = materialize(_usable(vectors))
    asked = materialize(_usable(queries))
    segments = max(1, -(-base.count() // SEGMENT_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row once in its part and in every part of the other side."""
        return rows.select(
            "*",
            F.size("embedding").alias("dimension"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other),
        )

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        return ids, flat.reshape(table.num_rows, -1)[first]

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = list(_search(*matrix(index), *matrix(asked), k)) if index.num_rows and asked.num_rows else []
        query, vector, score = zip(*found) if found else ((), (), ())
        return pa.table(
            {"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vector, pa.int64()), "score": pa.array(score, pa.float64())}
        )

    keys = ("dimension", "segment", "block")
    index = dealt(base, "segment", segments, "block", blocks).groupBy(*keys)
    wanted = dealt(asked, "block", blocks, "segment", segments).groupBy(*keys)
    found = index.cogroup(wanted).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
