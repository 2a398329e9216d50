"""Restaurant performance reports over the order table.

Each report is one aggregate over a column-pruned scan: a partial aggregate per task, one
shuffle on the group key and a top-k that keeps k rows per task instead of sorting the table.
Money and ratings are summed exactly (see ``dabba.functions.money``). Sorts name a tie-break
and the place of nulls, so results do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions.money import (
    PRICE_DECIMALS,
    RATING_DECIMALS,
    rounded_mean,
    rounded_pct,
    units,
    units_to_double,
)

COMPLETED = "completed"
CANCELLED = "cancelled"
TOP_K = 5
MIN_ORDERS_FOR_RATE = 10

REPORT_NAMES = (
    "top_restaurants",
    "status_distribution",
    "peak_hours",
    "weekend_vs_weekday",
    "price_bucket_volume",
    "cancellation_rate",
    "city_revenue",
)


# Group keys of the seven reports, and the additive measures they are built from.
REPORT_KEYS = ("order_status", "restaurant_name", "order_hour", "is_weekend", "price_bucket", "city")
MEASURES = ("_rows", "total_orders", "_price_units", "_priced", "_rating_units", "_rated")


def facts(table: DataFrame, *more: str) -> DataFrame:
    """Per-row additive measures of the order table, by the report keys and the columns ``more``.

    Every report sums these over its groups: rows, rows with an order id, exact price and
    rating units and how many of each are present. Sums of them equal the counts and sums
    over the rows, so the same reports run on a pre-aggregated table (``report_cube``).
    """
    def present(c: str):
        return F.col(c).isNotNull().cast("long")

    return table.select(
        *more,
        *REPORT_KEYS,
        F.lit(1).cast("long").alias("_rows"),
        present("order_id").alias("total_orders"),
        units("price", PRICE_DECIMALS).alias("_price_units"),
        present("price").alias("_priced"),
        units("rating", RATING_DECIMALS).alias("_rating_units"),
        present("rating").alias("_rated"),
    )


def report_cube(table: DataFrame, *more: str) -> DataFrame:
    """The measures summed per combination of all report keys: one scan feeds every report."""
    return facts(table, *more).groupBy(*more, *REPORT_KEYS).agg(*measure_sums())


def measure_sums() -> list:
    return [F.sum(c).alias(c) for c in MEASURES]


def _as_facts(table: DataFrame) -> DataFrame:
    return table if "_rows" in table.columns else facts(table)


def _completed(f: DataFrame) -> DataFrame:
    return f.where(F.col("order_status") == COMPLETED)


def _revenue():
    return units_to_double("_price_units", PRICE_DECIMALS).alias("total_revenue")


def _avg_price():
    return rounded_mean("_price_units", "_priced", PRICE_DECIMALS).alias("avg_order_value")


def _avg_rating():
    return rounded_mean("_rating_units", "_rated", RATING_DECIMALS).alias("avg_rating")


def restaurant_revenue(table: DataFrame) -> DataFrame:
    """Completed orders per restaurant as stored (null its own group), with exact sums."""
    return _completed(_as_facts(table)).groupBy("restaurant_name").agg(*measure_sums())


def rank_top_restaurants(grouped: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k groups with the greatest revenue (null revenue last; name, nulls last, breaks ties)."""
    return (
        grouped.orderBy(
            F.col("_price_units").desc_nulls_last(), F.col("restaurant_name").asc_nulls_last()
        )
        .limit(k)
        .select("restaurant_name", "total_orders", _revenue(), _avg_price(), _avg_rating())
    )


def top_restaurants(table: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k restaurants with the most completed-order revenue."""
    return rank_top_restaurants(restaurant_revenue(table), k)


def status_distribution(table: DataFrame) -> DataFrame:
    """Rows and share of each stored status over the whole table (all rows count)."""
    f = _as_facts(table)
    total = f.select(F.sum("_rows")).scalar()
    return (
        f.groupBy("order_status")
        .agg(F.sum("_rows").alias("count"))
        .select("order_status", "count", rounded_pct("count", total).alias("percentage"))
        .orderBy(F.col("count").desc(), F.col("order_status").asc_nulls_last())
    )


def peak_hours(table: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k hours of day with the most completed orders (earlier hour wins a tie)."""
    return (
        _completed(_as_facts(table))
        .groupBy("order_hour")
        .agg(*measure_sums())
        .orderBy(F.col("total_orders").desc(), F.col("order_hour").asc_nulls_last())
        .limit(k)
        .select("order_hour", "total_orders", _avg_price())
    )


def weekend_vs_weekday(table: DataFrame) -> DataFrame:
    """Completed orders on weekend days against weekdays.

    Groups are the stored flag values; anything but 1 is labelled 'Weekday', so a null flag
    shows as a second 'Weekday' row.
    """
    return (
        _completed(_as_facts(table))
        .groupBy("is_weekend")
        .agg(*measure_sums())
        .select(
            F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday").alias("day_type"),
            "total_orders",
            _revenue(),
            _avg_price(),
        )
        .orderBy(F.col("total_orders").desc(), "day_type")
    )


def price_bucket_volume(table: DataFrame) -> DataFrame:
    """Completed orders and revenue per stored price band; rows without a band are left out."""
    return (
        _completed(_as_facts(table))
        .where(F.col("price_bucket").isNotNull())
        .groupBy("price_bucket")
        .agg(*measure_sums())
        .orderBy(F.col("_price_units").desc_nulls_last(), "price_bucket")
        .select("price_bucket", "total_orders", _revenue())
    )


def cancellation_rate(
    table: DataFrame, k: int = TOP_K, min_orders: int = MIN_ORDERS_FOR_RATE
) -> DataFrame:
    """The k restaurants (with at least ``min_orders``) with the highest cancelled share.

    All statuses count; refunds count in the denominator only. Ranked by the rounded rate.
    """
    cancelled = F.when(F.col("order_status") == CANCELLED, F.col("_rows")).otherwise(F.lit(0))
    return (
        _as_facts(table)
        .groupBy("restaurant_name")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum(cancelled).alias("cancelled_orders"),
        )
        .where(F.col("total_orders") >= min_orders)
        .withColumn(
            "cancellation_rate_pct", rounded_pct("cancelled_orders", "total_orders")
        )
        .orderBy(
            F.col("cancellation_rate_pct").desc(), F.col("restaurant_name").asc_nulls_last()
        )
        .limit(k)
    )


def city_revenue(table: DataFrame) -> DataFrame:
    """Completed orders, revenue and average rating for every stored city value."""
    return (
        _completed(_as_facts(table))
        .groupBy("city")
        .agg(*measure_sums())
        .orderBy(F.col("_price_units").desc_nulls_last(), F.col("city").asc_nulls_last())
        .select("city", "total_orders", _revenue(), _avg_rating())
    )


REPORTS = {
    "top_restaurants": top_restaurants,
    "status_distribution": status_distribution,
    "peak_hours": peak_hours,
    "weekend_vs_weekday": weekend_vs_weekday,
    "price_bucket_volume": price_bucket_volume,
    "cancellation_rate": cancellation_rate,
    "city_revenue": city_revenue,
}


def all_reports(table: DataFrame) -> dict[str, DataFrame]:
    """The seven reports over one table, as named DataFrames."""
    return {name: REPORTS[name](table) for name in REPORT_NAMES}


def report_suite(
    spark: SparkSession, table: DataFrame, out_dir: str | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run the seven reports; optionally write each under ``out_dir/<report>``.

    Returns the row count of each report and the reports themselves. With ``out_dir`` the
    table is scanned once: its measures are summed per combination of the report keys,
    written, and all seven reports are computed from that small table; counts and reports are
    then read back from the written results, so each report runs once.
    """
    if out_dir is not None:
        cube = report_cube(table)
        cube.write.mode("overwrite").parquet(f"{out_dir}/_cube")
        table = spark.read.schema(cube.schema).parquet(f"{out_dir}/_cube")

    def deliver(name: str) -> DataFrame:
        report = REPORTS[name](table)
        report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(report.schema).parquet(f"{out_dir}/{name}")

    if out_dir is None:
        reports = all_reports(table)
    else:
        with ThreadPoolExecutor(len(REPORT_NAMES)) as pool:  # small jobs that do not fill a cluster one by one
            reports = dict(zip(REPORT_NAMES, pool.map(deliver, REPORT_NAMES)))
    counts = None
    for name in REPORT_NAMES:
        c = reports[name].select(F.lit(name).alias("report"), F.count("*").alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts, reports


def load_audit(table: DataFrame) -> DataFrame:
    """One-row profile: size, restaurants, average order value and date range."""
    return table.agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("restaurant_name").alias("unique_restaurants"),
        rounded_mean(
            F.sum(units("price", PRICE_DECIMALS)), F.count("price"), PRICE_DECIMALS
        ).alias("avg_order_value"),
        F.min("order_date").alias("earliest_date"),
        F.max("order_date").alias("latest_date"),
    )


def for_date(table: DataFrame, report_date: dt.date | str) -> DataFrame:
    """Rows of one order date. On a table partitioned by order_date this prunes partitions."""
    day = dt.date.fromisoformat(report_date) if isinstance(report_date, str) else report_date
    return table.where(F.col("order_date") == F.lit(day))


def daily_report(table: DataFrame, report_date: dt.date | str) -> DataFrame:
    """Top restaurants for one order date."""
    return top_restaurants(for_date(table, report_date))


def daily_reports(table: DataFrame, report_date: dt.date | str) -> dict[str, DataFrame]:
    """All seven reports restricted to one order date."""
    return all_reports(for_date(table, report_date))


ORDERS_VIEW = "orders"


def sql_query(spark: SparkSession, table: DataFrame, sql: str, view: str = ORDERS_VIEW) -> DataFrame:
    """Run analyst SQL over the order table, visible as the temporary view ``view``."""
    table.createOrReplaceTempView(view)
    return spark.sql(sql)
