"""Mixing sources to target weights.

The mix hands out equal blocks of words by the Sainte-Laguë method: a shard
of a source gets its k-th block while its target divided by 2k - 1 is at
least half a block.  For the number of blocks handed out in all, those are
the blocks with the highest quotients, so no ranking across shards is needed
and every shard gets an integer quota by itself.  Inside a shard the
documents stand in a seeded order and the quota takes consecutive blocks from
a seeded start, going round as often as the quota asks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amity.llm.text import word_count
from amity.operators.ranking import with_positions
from amity.session import materialize

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
# How often the mix may repeat a source at most.
MAX_REPEATS = 3
# Words in a block, and about how many words of a source make a shard.
BLOCK_WORDS = 16
SHARD_WORDS = 200_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources share the words of all in proportion to their weights, but none is
    repeated over ``MAX_REPEATS`` times; what it can't take is shared among
    the others, again by weight.  Null is a source like any other and comes last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    ranked = with_positions(sources, order)
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int")
    )
    weighed = materialize(ranked.select("source", "source_size", weight.alias("weight")))
    # The share per unit of weight only rises as sources reach their limit, so
    # this ends once a pass finds no further one.
    most = F.col("source_size") * MAX_REPEATS
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * share >= most
        row = weighed.agg(
            F.count_if(at_limit).alias("full"),
            F.sum(F.when(at_limit, most).otherwise(0)).alias("given"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, share = row["full"], (total - row["given"]) / row["open"]
    return weighed.select(
        "source", "source_size", F.least(F.col("weight") * F.lit(share), most.cast("double")).alias("target")
    )


def _overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.least(end, high) - F.greatest(start, low), F.lit(0))


def mix_documents(documents: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, passes``: what the mix takes of each document.

    ``taken`` counts words over all passes.  ``passes`` lists ``(first, end)``
    word ranges, one for each time the document is read, at most
    ``MAX_REPEATS`` in all; only documents at the ends of a shard's quota are
    cut.  Null and blank texts have size 0 and are not taken.  Every row is a
    document, repeated ones too.  The same rows and seed give the same mix.
    """
    return _mix(_sizes(documents), seed, weights)


def _sizes(documents: DataFrame, *keys: str) -> DataFrame:
    """``keys, doc_id, source, size, print`` of every row; ``print`` tells texts without an id apart."""
    text = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("print")
    return materialize(documents.select(*keys, "doc_id", "source", word_count(F.col("text")).alias("size"), text))


def _mix(sizes: DataFrame, seed: int, weights: tuple[float, ...]) -> DataFrame:
    """The mix of rows of ``sizes``, with the columns before ``print``."""
    given = sizes.columns[:-1]
    targets = materialize(source_targets(sizes, weights)).withColumnRenamed("source", "_source")
    joined = sizes.join(targets, sizes["source"].eqNullSafe(targets["_source"])).drop("_source")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"), F.col("print"))
    shards = F.ceil(F.col("source_size") / SHARD_WORDS)
    dealt = joined.withColumns(
        {"_draw": draw, "_shard": F.when(F.col("size") > 0, F.pmod(F.xxhash64(F.lit(seed + 1), draw), shards))}
    )
    empty = dealt.where("size = 0").select(
        *[*given, "source_size", "target"],
        F.lit(0).cast("bigint").alias("taken"),
        F.array().cast("array<struct<first:bigint,end:bigint>>").alias("passes"),
    )
    shard = Window.partitionBy("source", "_shard")
    placed = (
        dealt.where("size > 0")
        .withColumn("_end", F.sum("size").over(shard.orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_words", F.sum("size").over(shard))
    )
    # target / (2k - 1) >= block / 2 holds for the first floor(target / block + 1/2) blocks.
    quota = F.floor(F.col("target") * F.col("_words") / F.col("source_size") / BLOCK_WORDS + 0.5) * BLOCK_WORDS
    start = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "_shard"), F.col("_words"))
    placed = placed.withColumns(
        {"_quota": F.least(quota, F.col("_words") * MAX_REPEATS), "_first": F.col("_end") - F.col("size"), "_from": start}
    ).withColumns(
        {"_whole": F.floor(F.col("_quota") / F.col("_words")), "_to": F.col("_from") + F.pmod("_quota", "_words")}
    )
    # The last round may run past the shard's end and go on at its beginning.
    first, end, turn = F.col("_first"), F.col("_end"), F.col("_words")

    def part(shift: Column) -> Column:
        low = F.greatest(first + shift, F.col("_from")) - first - shift
        return F.struct(low.alias("first"), (low + _overlap(first + shift, end + shift, F.col("_from"), F.col("_to"))).alias("end"))

    whole = F.array_repeat(F.struct(F.lit(0).cast("bigint").alias("first"), F.col("size").alias("end")), F.col("_whole").cast("int"))
    ranges = F.filter(F.concat(whole, F.array(part(F.lit(0)), part(turn))), lambda x: x["end"] > x["first"])
    taken = F.aggregate("passes", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["first"])
    mixed = placed.withColumn("passes", ranges).withColumn("taken", taken)
    return mixed.select(*empty.columns).unionByName(empty)


def mixed_documents(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The rows of the mix, with the columns of ``documents``.

    A document stands in it once for each pass; where a quota ends inside a
    document, that pass has only the words it takes.
    """
    # The key is written with the rows, so that both sides of the join read the same one.
    keyed = materialize(documents.withColumn("_row", F.monotonically_increasing_id()))
    mix = _mix(_sizes(keyed, "_row"), seed, WEIGHTS).where("taken > 0")
    mix = materialize(mix.select(F.col("_row").alias("_key"), F.col("size").alias("_n"), F.col("passes").alias("_passes")))
    read = keyed.join(mix, F.col("_row") == F.col("_key")).withColumn("_pass", F.explode("_passes"))
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    skip = F.when(F.get(pieces, F.lit(0)).rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    first, n = F.col("_pass.first").cast("int"), (F.col("_pass.end") - F.col("_pass.first")).cast("int")
    cut = F.array_join(F.slice(pieces, first + skip + 1, n), "")
    text = F.when(n == F.col("_n"), F.col("text")).otherwise(cut)
    out = read.withColumn("text", text).select(*documents.columns)
    return out.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in out.columns else out
