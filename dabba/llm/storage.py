"""Cutting lineage through the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Rows that are worth a task of their own.
TASK_ROWS = 5_000


def _ensure_shared_folder(spark: SparkSession) -> None:
    """Use ``spark.checkpoint.dir``; only a single-machine session may fall back to a fresh
    local folder, because there every task sees the same disk."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
    elif context.master.startswith("local[") or context.master == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to shared storage, for results that several later steps read.

    The copy survives lost executors, and Spark's cleaner removes it once it is out of use if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    _ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def compacted(df: DataFrame) -> DataFrame:
    """``stored``, read back in no more tasks than its rows are worth.

    For jobs of many steps over tables that may be small: each task of a step writes a block for every
    shuffle partition, so many near-empty tasks write far more than their rows. Large tables keep
    their partitions.
    """
    seen = Observation()
    kept = stored(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return kept.coalesce(seen.get["rows"] // TASK_ROWS + 1)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in shared storage, of which later steps can read single columns."""
    spark = df.sparkSession
    _ensure_shared_folder(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
