"""Turns raw documents into a training corpus, stage by stage.

``run(spark, tables_dir)`` reads ``documents.parquet`` from a folder of tables.
Every stage works on what the one before has kept and is written before the
next one starts, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.llm import bpe, line_dedup, mixing, near_dedup, quality_rules
from amity.session import materialize
from amity.sources.tables import table_path


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that fail the quality rules, and documents that lose too much."""
    return quality_rules.keep_clean_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that stand on many sites.

    Passages on a few sites wait until near copies are gone: without them, a
    near copy would no longer be known as one, and its rest would stay.
    """
    return line_dedup.drop_shared_lines(docs, passages=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one copy of passages that the others share."""
    return line_dedup.drop_shared_lines(materialize(near_dedup.drop_near_duplicates(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut sources to their target weights."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids, and the text that they decode to."""
    return bpe.encode_documents(docs, decoded=True)


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus that all stages make of the documents in ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
