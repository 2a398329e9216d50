"""Live monitoring: hourly dirty share of arriving lines, and hourly restaurant revenue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions import parse_order_time, standard_name
from dabba.functions.money import PRICE_DECIMALS, units, units_to_double
from dabba.operators.quality import dirty_flag
from dabba.schema import DEFAULT_TS_FORMAT, DIRTY_ALERT_PCT
from dabba.sources.feed import normalise_missing

log = logging.getLogger(__name__)

LINE_FLAGS = "batch_id string, line_no bigint, window_start timestamp_ntz, dirty boolean, epoch bigint"


def hourly_dirty_counts(flags: DataFrame) -> DataFrame:
    """Lines and dirty lines per hour of arrival; copies of a line count once."""
    once = flags.dropDuplicates(["batch_id", "line_no"])
    return once.groupBy("window_start").agg(F.count("*").alias("lines"), F.count_if("dirty").alias("dirty_lines"))


def with_alert(counts: DataFrame, threshold: float = DIRTY_ALERT_PCT) -> DataFrame:
    pct = F.col("dirty_lines") * 100.0 / F.col("lines")
    return counts.withColumn("dirty_pct", pct).withColumn("alert", pct > threshold)


def dirty_rate_sink(out_path: str, threshold: float = DIRTY_ALERT_PCT):
    """foreachBatch writer: store each line's hour and flag, and alert on hours above the threshold.

    Only the hours that an epoch's lines fall into are counted again, over all lines stored for them,
    so a line counts in its hour however late it comes. A replayed epoch replaces its own lines.
    """

    def write(lines: DataFrame, epoch_id: int) -> None:
        hour = F.date_trunc("hour", F.col("received_at")).cast("timestamp_ntz")
        flags = normalise_missing(lines).select("batch_id", "line_no", hour.alias("window_start"), dirty_flag().alias("dirty"))
        path = f"{out_path}/epoch={epoch_id}"
        flags.write.mode("overwrite").parquet(path)
        spark = lines.sparkSession
        touched = [r[0] for r in spark.read.parquet(path).select("window_start").distinct().collect()]
        stored = spark.read.schema(LINE_FLAGS).parquet(out_path).where(F.col("window_start").isin(touched))
        for r in with_alert(hourly_dirty_counts(stored), threshold).where("alert").collect():
            log.warning("dirty lines at %.2f%% in hour %s, above %s%%", r["dirty_pct"], r["window_start"], threshold)

    return write


def window_rates(spark: SparkSession, out_path: str) -> DataFrame:
    """Every hour's share of dirty lines over all lines stored so far."""
    counts = with_alert(hourly_dirty_counts(spark.read.schema(LINE_FLAGS).parquet(out_path)))
    return counts.select("window_start", "lines", "dirty_lines", "dirty_pct", "alert")


def revenue(kept_clean: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """Completed orders and exact revenue per (window_start, restaurant_name)."""
    completed = (F.col("order_status") == "completed") & F.col("order_timestamp").isNotNull()
    return (
        kept_clean.where(completed)
        .select(
            F.date_trunc("hour", parse_order_time("order_timestamp", fmt)).cast("timestamp_ntz").alias("window_start"),
            standard_name("restaurant_name").alias("restaurant_name"),
            units("price", PRICE_DECIMALS).alias("_units"),
        )
        .groupBy("window_start", "restaurant_name")
        .agg(F.count("*").alias("orders"), F.sum("_units").alias("_u"))
        .select("window_start", "restaurant_name", "orders", units_to_double("_u", PRICE_DECIMALS).alias("revenue"))
    )
