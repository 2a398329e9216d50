"""Zones: folders of batches, one sub-folder per ``batch_id``.

The landing and quarantine zones are written together, in one job, as
``<root>/zone=landing/batch_id=<id>`` and ``<root>/zone=quarantine/batch_id=<id>``; the
transformed zone is ``<root>/batch_id=<id>``. Writes overwrite only the batches they hold, so
re-running a batch replaces it and leaves the others alone.

A landed or quarantined batch without lines is kept as one row that holds its ``batch_id`` alone, so any
number of such batches is written in one job. Readers leave these rows out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dabba.schema import FEED_SCHEMA, TRANSFORMED_SCHEMA

LANDING = "landing"
QUARANTINE = "quarantine"

# Both zones read together; the folder names give ``zone`` and ``batch_id`` (always text).
ZONES_SCHEMA = T.StructType(
    [f for f in FEED_SCHEMA.fields if f.name != "batch_id"]
    + [T.StructField("zone", T.StringType()), T.StructField("batch_id", T.StringType())]
)

# False for the row that stands for a batch without lines.
IS_LINE = "line_no is not null or received_at is not null"


def write_batches(df: DataFrame, path: str, partition_by: tuple = ("batch_id",)) -> None:
    (
        df.write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows below ``path``; none if no batch ever wrote there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def zone_path(root: str, zone: str) -> str:
    return f"{root}/zone={zone}"


def read_zone(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """Lines of one zone, in feed column order, with ``batch_id`` from the folder names."""
    df = _read_written(spark, zone_path(root, zone), FEED_SCHEMA)
    return df.where(IS_LINE).select(*FEED_SCHEMA.fieldNames())


def read_transformed(spark: SparkSession, path: str) -> DataFrame:
    df = _read_written(spark, path, TRANSFORMED_SCHEMA)
    return df.select(*TRANSFORMED_SCHEMA.fieldNames())


def empty_batches(batches: DataFrame) -> DataFrame:
    """What a zone holds for each ``batch_id`` of ``batches`` if the batch has no lines."""
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields if f.name != "batch_id"]
    return batches.select("batch_id", *nothing).select(*FEED_SCHEMA.fieldNames())
