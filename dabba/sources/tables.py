"""Readers for the stored tables, always with the declared schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dabba.schema import FEED_SCHEMA, HEADERS_SCHEMA, LOAD_HISTORY_SCHEMA, TABLE_SCHEMA

FEED = "order_feed"
HEADERS = "feed_headers"
ORDERS = "warehouse_orders"
LOAD_HISTORY = "load_history"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw order lines: one row per line of a received batch file (copies possible)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per received batch file with its header, column names in file order."""
    return spark.read.schema(HEADERS_SCHEMA).parquet(path)


def read_orders_table(spark: SparkSession, path: str) -> DataFrame:
    """The keyed order table, in stored column order.

    Reading with the schema keeps an all-null partition column typed; the select restores
    the column order when ``order_date`` comes from folder names.
    """
    return spark.read.schema(TABLE_SCHEMA).parquet(path).select(*TABLE_SCHEMA.fieldNames())


def read_load_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOAD_HISTORY_SCHEMA).parquet(path)
