"""Rows whose key comes more than once, told apart without moving the rows whose key does not.

Redeliveries are a small share of all lines. Only their keys are needed to find them, so a rule on
repeated orders has to shuffle only the few rows that it can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.session import new_work_dir

# Repeated keys that are still sent to every task, at about 40 bytes each.
MOST_KEYS = 4_000_000


def repeated_keys(keys: DataFrame, times: int = 2, most: int = MOST_KEYS) -> DataFrame | None:
    """Hashes of the rows that ``keys`` holds at least ``times``; None if there are more than ``most``."""
    spark = keys.sparkSession
    path = f"{new_work_dir(spark, 'repeats')}/keys"
    hashes = keys.groupBy(F.xxhash64(*keys.columns).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    hashes.where(F.col("_n") >= times).select("_key").write.parquet(path)
    hashes = spark.read.schema("_key bigint").parquet(path)
    return hashes if hashes.count() <= most else None


def listed_keys(keys: DataFrame) -> DataFrame | None:
    """Hashes of all rows of ``keys``, to pick their rows with ``split_repeats``; None if there are too many."""
    return repeated_keys(keys, times=1)


def split_repeats(rows: DataFrame, columns: list[str], repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``columns`` are among the ``repeated_keys``, and the others.

    All rows of one key are on the same side. A few single ones may be among the first, since hashes can
    agree; a rule on repeated rows must leave them as they are.
    """
    keyed = rows.withColumn("_key", F.xxhash64(*columns))
    several = keyed.join(F.broadcast(repeated), "_key", "left_semi")
    alone = keyed.join(F.broadcast(repeated), "_key", "left_anti")
    return several.drop("_key"), alone.drop("_key")
