"""Feed and table profiles: redeliveries, lateness, completeness, spelling variants, customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.functions import parse_order_time, standard_name, strip
from dabba.schema import DEFAULT_TS_FORMAT, NUMERIC_ORDER_COLUMNS, ORDER_COLUMNS

PAYLOAD_COLUMNS = tuple(c for c in ORDER_COLUMNS if c != "order_id")


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Order ids on two or more distinct lines, with how many batches and payloads they span.

    Payloads compare the nine other order columns as a struct: nulls equal nulls and NaN
    equals NaN, since Spark normalises floating keys before grouping.
    """
    payload = F.struct(*PAYLOAD_COLUMNS)
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct(payload).alias("payloads"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("lines") >= 2)
    )


def late_arrivals(
    lines: DataFrame, lateness_seconds: int = 24 * 3600, fmt: str = DEFAULT_TS_FORMAT
) -> DataFrame:
    """Per batch: lines, lines with an order time, lines later than ``lateness_seconds``."""
    placed = parse_order_time("order_timestamp", fmt)
    delay_us = F.timestamp_diff("MICROSECOND", placed, F.col("received_at"))
    return (
        lines.withColumn("_delay_us", delay_us)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("_delay_us").alias("timed_lines"),
            F.count_if(F.col("_delay_us") > lateness_seconds * 1_000_000).alias("late_lines"),
            F.max("_delay_us").alias("_max_us"),
        )
        .select(
            "batch_id",
            "lines",
            "timed_lines",
            "late_lines",
            F.floor(F.col("_max_us") / 1_000_000).cast("long").alias("max_delay_seconds"),
        )
    )


def feed_null_profile(lines: DataFrame, columns: tuple = ORDER_COLUMNS) -> DataFrame:
    """Nulls per batch and column in one pass: one aggregate, then an unpivot of its row.

    NaN counts as null; blank text does not.
    """
    def is_missing(c: str):
        col = F.col(c)
        return col.isNull() | F.isnan(col) if c in NUMERIC_ORDER_COLUMNS else col.isNull()

    counts = lines.groupBy("batch_id").agg(
        F.count("*").alias("lines"), *[F.count_if(is_missing(c)).alias(c) for c in columns]
    )
    return (
        counts.unpivot(["batch_id", "lines"], list(columns), "column_name", "nulls")
        .withColumn("null_pct", F.col("nulls") * 100.0 / F.col("lines"))
        .select("batch_id", "column_name", "lines", "nulls", "null_pct")
    )


def _variants(pairs: DataFrame, key: str, value: str, count_name: str) -> DataFrame:
    """Group (key, value, n) rows by key; keep keys reached from two or more values.

    Values are first reduced to one row per (key, value), so the collected list is the
    distinct spellings of one key, not its rows.
    """
    return (
        pairs.groupBy(key, value)
        .agg(F.count("*").alias("_n"))
        .groupBy(key)
        .agg(
            F.count("*").alias("_values"),
            F.array_sort(F.collect_list(value)).alias("variants"),
            F.sum("_n").alias(count_name),
        )
        .where(F.col("_values") >= 2)
        .select(key, "variants", count_name)
    )


def city_spelling_variants(table: DataFrame) -> DataFrame:
    """City values that differ only by case or padding (accents still count)."""
    cities = table.where(F.col("city").isNotNull()).select(
        F.lower(strip("city")).alias("city_key"), "city"
    )
    return _variants(cities, "city_key", "city", "rows")


def restaurant_name_variants(lines: DataFrame) -> DataFrame:
    """Raw restaurant spellings that standardisation merges into one name."""
    names = lines.where(F.col("restaurant_name").isNotNull()).select(
        standard_name("restaurant_name").alias("_std"), F.col("restaurant_name").alias("_raw")
    )
    out = _variants(names, "_std", "_raw", "lines")
    return out.select(F.col("_std").alias("restaurant_name"), "variants", "lines")


def repeat_customers(table: DataFrame) -> DataFrame:
    """Customers (phone tokens) with two or more orders; no raw phone or name is output."""
    return (
        table.where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("order_status") == "completed").alias("completed_orders"),
            F.count_distinct("restaurant_name").alias("restaurants"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .where(F.col("orders") >= 2)
    )


def status_changes(clean_lines: DataFrame) -> DataFrame:
    """Orders whose clean deliveries carry two or more statuses, first and last in arrival order.

    Arrival order is (received_at, batch_id, line_no). Two statuses differ exactly when the
    least and greatest differ, which avoids a distinct count.
    """
    order = F.struct("received_at", "batch_id", "line_no")
    return (
        clean_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min_by("order_status", order).alias("first_status"),
            F.max_by("order_status", order).alias("last_status"),
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.min("order_status").alias("_lo"),
            F.max("order_status").alias("_hi"),
        )
        .where(F.col("_lo") != F.col("_hi"))
        .drop("_lo", "_hi")
    )


def load_history_summary(history: DataFrame) -> DataFrame:
    """Per batch in the load log: attempts, failures, whether and when it loaded.

    ``load_seconds`` is the duration of the first successful attempt.
    """
    ok = F.col("status") == "loaded"
    first_ok = F.min_by(F.struct("started_at", "finished_at"), F.when(ok, F.col("started_at")))
    return (
        history.dropDuplicates()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == "failed").alias("failed_attempts"),
            F.coalesce(F.max(ok), F.lit(False)).alias("loaded"),
            F.min("started_at").alias("first_started_at"),
            first_ok.alias("_ok"),
        )
        .select(
            "batch_id",
            "attempts",
            "failed_attempts",
            "loaded",
            "first_started_at",
            F.col("_ok.finished_at").alias("loaded_at"),
            F.timestamp_diff("SECOND", F.col("_ok.started_at"), F.col("_ok.finished_at")).alias(
                "load_seconds"
            ),
        )
    )
