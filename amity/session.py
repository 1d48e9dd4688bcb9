"""Session settings the jobs rely on.

On a cluster the session comes from the platform; ``configure`` only fills
in what is unset.  The checkpoint folder must be shared storage named by
``spark.checkpoint.dir``; it is read from the session, never invented.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans are designed around: adaptive execution re-plans joins
# from measured sizes, coalesces small partitions and splits skewed ones.
# Lists of ids take up to forty times as much memory as in a shuffle, so a task
# gets few compressed bytes; Spark's own size makes tasks of several GB.
TASK_SIZE, TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"
RECOMMENDED_CONF = {
    TASK_SIZE: TASK_BYTES,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def bound_tasks(spark: SparkSession) -> SparkSession:
    """Keep what one task holds small however large the tables are.

    A size that the session already sets is left alone.
    """
    if spark.conf.get(TASK_SIZE, None) is None:
        spark.conf.set(TASK_SIZE, TASK_BYTES)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the SparkContext, else from ``spark.checkpoint.dir``; the
    context is pointed at the latter when only the setting is present.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


# Folders that this process has written and not yet removed.
_written: list[str] = []


def release(spark: SparkSession) -> None:
    """Remove the intermediate tables that this process wrote.

    Call it once the results that read them are saved; results that are not
    saved yet can't be read afterwards.
    """
    jvm = spark.sparkContext._jvm
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the session's checkpoint
    folder and return a DataFrame that reads it back.

    Used for an intermediate result that several branches of one plan read:
    the input is scanned and parsed once instead of once per branch, and the
    lineage is cut, so a lost executor costs a re-read of the written files
    rather than a re-parse of the raw export.  One write job, columnar and
    compressed; the read back gets column pruning and filter pushdown.
    Each call writes a new folder, so concurrent queries never share one;
    :func:`release` removes them.
    """
    spark = df.sparkSession
    folder = os.path.join(checkpoint_dir(spark), f"amity-{uuid.uuid4().hex}")
    _written.append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
