"""The operators applied to whole tables of a folder.

Each function takes ``(spark, tables_dir)``, reads the named Parquet tables in
full and returns one row per document, page or found neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm import (
    bpe,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    quality_model,
    quality_rules,
    secret_scan,
    toxicity,
    url_filter,
)
from amity.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the decoded text."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.encode_documents(documents, decoded=True)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, their digest, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *map(count, kinds),
        _sha256(joined(base)).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the line-first quality rules find in every document, and whether it stays."""
    judged = quality_rules.with_rule_columns(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.drop("text", "clean_text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix_documents(_table(spark, tables_dir, "documents")).drop("source", "passes")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page, by rule or by its host's standing in the link graph."""
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality, given its text and its site."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality_model.score_documents(documents, labels)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_dedup.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_shared_lines(documents)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic.  A third of the labels is held out from training, to measure by."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.score_documents(documents, labels.where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
