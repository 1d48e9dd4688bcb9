"""Removal of lines that many sites share.

One HyperLogLog sketch per line holds the sites it stands on; sketches merge
by aggregation, so a line on every page costs one small row per task.  Lines
whose estimate is near the threshold get an exact count.  A line on enough
sites for its length is boilerplate: it stays in the document with the smallest id and goes
from all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.text import NOT_SPACE
from amity.session import materialize

# Distinct sites from which on a line of up to SHORT words is boilerplate.  Longer
# lines recur less by chance: the number falls evenly, to two sites from LONG words on.
MIN_SITES = 10
SHORT, LONG = 10, 50
# Sketch size (log2 of its registers); estimates within this share of the
# threshold, over five standard errors, are counted exactly.
SKETCH_BITS = 12
NEAR = 0.1


def _sites_needed(words: Column, min_sites: int) -> Column:
    """Distinct sites from which on a line of so many words is boilerplate."""
    length = F.greatest(F.least(words, F.lit(LONG)), F.lit(SHORT))
    falling = F.ceil(min_sites - (min_sites - 2) * (length - SHORT) / (LONG - SHORT))
    return F.least(falling, F.lit(min_sites))


def shared_lines(
    documents: DataFrame, min_sites: int = MIN_SITES, site: str = "source", passages: bool = True
) -> DataFrame:
    """``line_hash, keeper``: lines on enough sites, and the smallest ``doc_id`` with each.

    Short lines need ``min_sites`` sites and longer ones fewer; without
    ``passages`` all lines need ``min_sites``.
    Lines are compared without the space around them.  A null site counts as
    none; rows without ``doc_id`` count for the spread but keep no line.
    """
    lines = _lines(documents, site)
    sketched = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min("doc_id").alias("keeper"),
        (F.max(_sites_needed(F.regexp_count("line", F.lit(NOT_SPACE + "+")), min_sites)) if passages else F.lit(min_sites)).alias("needed"),
    )
    wide = materialize(sketched.where(F.col("sites") >= F.col("needed") * (1 - NEAR)))
    near = wide.where(F.col("sites") < F.col("needed") * (1 + NEAR)).select("line_hash")
    exact = lines.join(near, "line_hash").groupBy("line_hash").agg(F.countDistinct("site").alias("exact"))
    counted = wide.join(exact, "line_hash", "left")
    return counted.where(F.coalesce("exact", "sites") >= F.col("needed")).select("line_hash", "keeper")


def _hash(line: Column) -> Column:
    """Hash of a line; null if it has no word."""
    return F.when(line.rlike(NOT_SPACE), F.xxhash64(F.trim(line, F.lit(" \t\x0b\f\r"))))


def _lines(documents: DataFrame, site: str) -> DataFrame:
    """``doc_id, site, line, line_hash`` for every line with a word."""
    lines = documents.select("doc_id", F.col(site).alias("site"), F.explode(F.split("text", "\n", -1)).alias("line"))
    return lines.withColumn("line_hash", _hash(F.col("line"))).where("line_hash is not null")


def remove_shared_lines(
    documents: DataFrame, min_sites: int = MIN_SITES, site: str = "source", passages: bool = True
) -> DataFrame:
    """``documents`` without boilerplate lines, with ``removed_lines`` (bigint) per row.

    Every row stays, also one that loses all its lines (its text is then
    empty).  Null texts stay null.  Rows that repeat a ``doc_id`` are cleaned
    alike, so the keeper's copies under the same id keep the line too.
    """
    shared = materialize(shared_lines(documents, min_sites, site, passages))
    lost = (
        _lines(documents, site)
        .join(shared, "line_hash")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id")
        .agg(F.collect_set("line_hash").alias("_lost"))
    )
    lost = materialize(lost).withColumnRenamed("doc_id", "_id")
    joined = documents.join(lost, documents["doc_id"].eqNullSafe(lost["_id"]), "left")
    marked = F.zip_with(
        F.split("text", "\n", -1),
        F.transform(F.split("text", "\n", -1), _hash),
        lambda line, h: F.struct(line.alias("line"), F.coalesce(F.array_contains("_lost", h), F.lit(False)).alias("gone")),
    )
    rest = F.transform(F.filter("_marked", lambda x: ~x["gone"]), lambda x: x["line"])
    return (
        joined.withColumn("_marked", F.when(F.col("_lost").isNotNull(), marked))
        .withColumn("removed_lines", F.coalesce(F.size(F.filter("_marked", lambda x: x["gone"])), F.lit(0)).cast("bigint"))
        .withColumn("text", F.when(F.col("_lost").isNotNull(), F.array_join(rest, "\n")).otherwise(F.col("text")))
        .select(*[F.col(c) for c in documents.columns if c != "removed_lines"], "removed_lines")
    )


def drop_shared_lines(documents: DataFrame, passages: bool = True) -> DataFrame:
    """``documents`` without boilerplate lines, and without the rows that had nothing else."""
    cleaned = remove_shared_lines(documents, passages=passages)
    rest = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(NOT_SPACE)).select(*documents.columns)
    return rest.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in rest.columns else rest
