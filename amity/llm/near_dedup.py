"""Groups of near copies by min-max hashing.

Each text becomes its set of five-word shingles.  Under every permutation
both the smallest and the largest hash are kept, so a signature costs half
the hash evaluations of its length.  Bands of the signature put similar texts
into common buckets; what the buckets suggest is confirmed on the full sets.

Texts in a bucket are compared with the bucket's first text, not with each
other.  Where a bucket still holds several components after that, the texts
outside its largest one are compared with all of the others, so no link that
could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.cache import ByteBoundedCache
from amity.llm.components import components, with_component
from amity.session import materialize

SHINGLE_WORDS = 5
# Documents are linked from this share of common shingles on, in percent.
SIMILARITY = 75
# A band of 6 values agrees with probability 0.75 ** 6 at the threshold, so all
# 48 bands miss a pair there once in 10,000 times, and rarer above it.
BANDS, ROWS = 48, 6
# Texts that one task compares with the same text.
GROUP_TEXTS = 256
# Rows of ids (20 bytes each) up to which they are sent to the texts; longer
# lists are joined by shuffling both.
BROADCAST_ROWS = 1_000_000

# Bytes of word hashes that a Python worker keeps.
CACHED_BYTES = 24_000_000

# Texts also have 2 ** 10 parities: whether an odd number of the text's shingles fall into
# each part of the hash range.  Two texts have at least as many shingles apart
# as parities, so this rules out no pair that is similar enough.
PARITY_BITS = 10
PARITY_LONGS = (1 << PARITY_BITS) // 64

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 2048


class _WordHashes(ByteBoundedCache):
    """64-bit hashes of words, kept for the words that recur."""

    def __init__(self):
        super().__init__(CACHED_BYTES)

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = xxhash.xxh64_intdigest(word)
        self.keep(word, value)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _PRIME
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes | None, hashes: _WordHashes) -> np.ndarray:
    """Ascending distinct hashes of the text's shingles.

    A-Z count as a-z and words end at white space.  A text of fewer than five
    words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    whole = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        whole = whole * _PRIME + h[i : len(h) - size + 1 + i]
    return np.unique(_mixed(whole))


def _band_keys(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key per band of the min-max signature of a set of hashes."""
    least, most = np.full(len(factors), ~np.uint64(0)), np.zeros(len(factors), np.uint64)
    for start in range(0, len(found), _PIECE):
        permuted = factors[:, None] * found[None, start : start + _PIECE]
        np.minimum(least, permuted.min(1), out=least)
        np.maximum(most, permuted.max(1), out=most)
    rows = np.concatenate([least.reshape(BANDS, -1), most.reshape(BANDS, -1)], axis=1)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in rows.T:
        keys = _mixed(keys * _PRIME + row)
    return keys.view(np.int64)


def _parities(found: np.ndarray) -> np.ndarray:
    """Whether each part of the hash range holds an odd number of ``found``, as packed bits."""
    parts = (found >> np.uint64(64 - PARITY_BITS)).astype(np.int64)
    odd = np.bincount(parts, minlength=1 << PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, print, bands, parities``: ``print`` is equal for equal sets only."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hashes = _WordHashes()
        factors = np.random.default_rng(11).integers(0, 1 << 63, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            sizes, prints, bands, parities = [], [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = shingles(text.as_py(), hashes)
                sizes.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(_band_keys(found, factors) if len(found) else np.empty(0, np.int64))
                parities.append(_parities(found) if len(found) else None)
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*bands, np.empty(0, np.int64)])))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), keys]
            columns.append(pa.array(parities, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "print", "bands", "parities"])

    schema = (
        "doc_id bigint, n_shingles bigint, print binary, bands array<bigint>, parities array<bigint>"
    )
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, schema)


def _confirmed(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``node, other`` pairs whose full shingle sets are similar enough.

    A text that many are compared with is sent to several tasks, each with a
    bounded share of the others.
    """
    counts = materialize(pairs.groupBy("other").agg(F.ceil(F.count(F.lit(1)) / GROUP_TEXTS).cast("int").alias("parts")))
    parted = pairs.join(counts, "other").select(
        F.col("node").alias("doc_id"), "other", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    )
    firsts = counts.select(
        F.col("other").alias("doc_id"), "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    wanted = materialize(parted.unionByName(firsts))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").join(wanted, "doc_id")

    def compare(group: pa.Table) -> pa.Table:
        hashes = _WordHashes()
        ids, first = group["doc_id"].to_pylist(), group["other"][0].as_py()
        texts = group["text"].cast(pa.large_binary())
        base = shingles(texts[ids.index(first)].as_py(), hashes)
        linked = []
        for i, text in zip(ids, texts):
            found = shingles(text.as_py(), hashes)
            common = len(np.intersect1d(base, found, assume_unique=True))
            if i != first and 100 * common >= SIMILARITY * (len(base) + len(found) - common):
                linked.append(i)
        return pa.table({"node": pa.array(linked, pa.int64()), "other": pa.array([first] * len(linked), pa.int64())})

    return texts.groupBy("other", "part").applyInArrow(compare, "node bigint, other bigint")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links of at least 75 %
    common shingles lead to; ``kept`` marks it.  Null and blank texts have no
    shingles and stand alone.  Rows that repeat a ``doc_id`` share its group.
    Rows without ``doc_id`` stand alone too and are kept, with a null group.
    """
    signed = materialize(_signatures(documents))
    known = signed.where("doc_id is not null and print is not null")
    # Equal sets are one text from here on, under its smallest id.
    texts = materialize(known.groupBy("print").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies")))
    first = signed.join(texts, (signed["doc_id"] == texts["text_id"]) & (signed["print"] == texts["print"]), "left_semi")
    described = materialize(first.select(F.col("doc_id").alias("node"), "n_shingles", "parities").distinct())
    rows = first.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))
    leaders = rows.groupBy("bucket").agg(F.min("node").alias("other"), F.max("node").alias("_last")).where("other != _last")
    buckets = materialize(rows.join(materialize(leaders.drop("_last")), "bucket"))

    # First the text that a text shares most buckets with, then every other leader.
    shared = buckets.where("node != other").groupBy("node", "other").agg(F.count(F.lit(1)).alias("n"))
    shared = materialize(shared)
    likeliest = shared.groupBy("node").agg(F.max_by("other", F.struct("n", -F.col("other"))).alias("other"))
    found = components(_confirmed(documents, likeliest))
    found = _joined(documents, found, _apart(shared.select("node", "other"), found))
    found = _joined(documents, found, _pairs_left(buckets, found, described))

    # Copies under another id follow the text that stands for them.
    group = texts.join(found, texts["text_id"] == found["node"], "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "text_id").alias("component_id")
    )
    grouped = signed.join(materialize(group), F.col("print") == F.col("_print"), "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _joined(documents: DataFrame, found: DataFrame, pairs: DataFrame) -> DataFrame:
    """The components ``found``, joined where ``pairs`` are confirmed."""
    pairs = materialize(pairs)
    if pairs.isEmpty():
        return found
    return components(_confirmed(documents, pairs), found)


def _parities_fit() -> Column:
    """Whether two sets of these sizes and parities can be similar enough."""
    apart = sum(
        (F.bit_count(F.get("parities", F.lit(i)).bitwiseXOR(F.get("other_parities", F.lit(i)))) for i in range(PARITY_LONGS)), F.lit(0)
    )
    return (100 + SIMILARITY) * apart <= (100 - SIMILARITY) * (F.col("n_shingles") + F.col("other_shingles"))


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs whose texts are in different components."""
    named = with_component(with_component(pairs, found, "node", "node_in"), found, "other", "other_in")
    return named.where("node_in != other_in").select("node", "other")


def _pairs_left(buckets: DataFrame, found: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs of texts that share a bucket but no component yet.

    Only buckets with several components matter, and in those only the texts
    outside the largest component look for partners, among those whose size and
    parities allow it, which rules out no pair that is similar enough.  A pair comes from the first bucket that it shares.
    """
    named = materialize(with_component(buckets.select("bucket", "node"), found, "node", "node_in"))
    sizes = named.groupBy("bucket", "node_in").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("bucket").agg(
        F.max_by("node_in", F.struct("n", "node_in")).alias("largest"), F.count(F.lit(1)).alias("several")
    )
    mixed = materialize(named.join(materialize(largest.where("several > 1")), "bucket"))
    # At most one bucket per band.
    own = materialize(mixed.groupBy("node").agg(F.collect_set("bucket").alias("shared")).join(described, "node"))
    mixed = mixed.select("bucket", "node", "node_in", "largest").join(own, "node")
    names = {"node": "other", "node_in": "other_in", "n_shingles": "other_shingles", "shared": "other_shared", "parities": "other_parities"}
    outside = mixed.where("node_in != largest").select("bucket", *[F.col(c).alias(n) for c, n in names.items()])
    once = (F.col("node_in") == F.col("largest")) | (F.col("node") > F.col("other"))
    sizes_fit = 100 * F.least("n_shingles", "other_shingles") >= SIMILARITY * F.greatest("n_shingles", "other_shingles")
    near = (F.col("node_in") != F.col("other_in")) & once & sizes_fit & _parities_fit()
    first = F.col("bucket") == F.array_min(F.array_intersect("shared", "other_shared"))
    pairs = mixed.join(outside, "bucket").where(near & first)
    return pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, with the columns of ``documents``.

    Of rows that repeat a kept ``doc_id`` one stays.
    """
    groups = near_duplicate_groups(documents).where("kept").groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    kept = documents.join(materialize(groups), F.col("doc_id").eqNullSafe(F.col("_id")))
    several = (F.col("_n") > 1) & F.col("_id").isNotNull()
    once = kept.where(~several).unionByName(kept.where(several).dropDuplicates(["_id"]))
    return once.select(*documents.columns)
