"""Reports over time: monthly scorecards, customer cohorts, restated revenue and daily reports.

Amounts are summed in whole hundredths and rounded half away from zero, so results do not depend on
how Spark partitions the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.money import (
    PRICE_DECIMALS, RATING_DECIMALS, round_half_away, rounded_mean, rounded_pct, units, units_to_double,
)
from dabba.plans import reports

COMPLETED, CANCELLED = "completed", "cancelled"
REPORT_HOUR = 23


def _known(column: str) -> Column:
    """The value, with NaN as null."""
    return F.when(~F.isnan(column), F.col(column))


def restaurant_scorecard(table: DataFrame) -> DataFrame:
    """Orders, revenue, rating, cancellations and revenue rank per restaurant and calendar month.

    Changes compare with the calendar month before and are null if the restaurant had no order in it.
    Orders without a date are left out; a null restaurant is one of its own.
    """
    done = F.col("order_status") == COMPLETED
    months = (
        table.where("order_date is not null")
        .groupBy("restaurant_name", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(done).alias("completed_orders"),
            F.coalesce(F.sum(F.when(done, units(_known("price")))), F.lit(0)).alias("_revenue"),
            F.sum(F.when(done, units(_known("rating"), RATING_DECIMALS))).alias("_rating"),
            F.count(F.when(done, _known("rating"))).alias("_rated"),
            F.count_if(F.col("order_status") == CANCELLED).alias("_cancelled"),
        )
    )
    ranked = months.withColumn("revenue_rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("_revenue"))).cast("long"))
    own = Window.partitionBy("restaurant_name").orderBy("month")

    def before(column: str) -> Column:
        return F.when(F.lag("month").over(own) == F.add_months("month", -1), F.lag(column).over(own))

    compared = ranked.withColumn("_rank_before", before("revenue_rank")).withColumn("_revenue_before", before("_revenue"))
    change = round_half_away((F.col("_revenue") - F.col("_revenue_before")) * 10000, "_revenue_before") / 100.0
    return compared.select(
        "restaurant_name", "month", "total_orders", "completed_orders",
        units_to_double("_revenue").alias("revenue"),
        rounded_mean("_rating", "_rated", RATING_DECIMALS).alias("avg_rating"),
        rounded_pct("_cancelled", "total_orders").alias("cancellation_rate_pct"),
        "revenue_rank",
        (F.col("_rank_before") - F.col("revenue_rank")).alias("rank_change"),
        change.alias("revenue_change_pct"),
    )


def customer_retention(table: DataFrame) -> DataFrame:
    """Activity and revenue of customers by the month of their first completed order and months since.

    A customer is a phone token. Orders are summed per customer and month first.
    """
    counted = table.where((F.col("order_status") == COMPLETED) & F.col("order_date").isNotNull() & F.col("phone").isNotNull())
    active = counted.groupBy("phone", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum(units(_known("price"))), F.lit(0)).alias("_revenue")
    )
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("phone")))
    months = active.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), F.sum("_revenue").alias("_revenue")
    )
    # Every customer of a cohort orders in its first month.
    first = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return months.withColumn("cohort_customers", first).select(
        "cohort_month", "months_after", "cohort_customers", "active_customers",
        rounded_pct("active_customers", "cohort_customers").alias("retention_pct"),
        "orders", units_to_double("_revenue").alias("revenue"),
    )


def report_restatement(lines: DataFrame) -> DataFrame:
    """Each date's completed revenue as its 23:00 report knew it, and as it finally is.

    ``lines`` are clean feed lines with ``order_date``. A line tells the state of its order until the next
    line of the same order arrives; lines without an order id are orders of their own.
    """
    own = F.concat_ws(":", F.lit("line"), "batch_id", "line_no")
    order = F.when(F.col("order_id").isNull(), own).otherwise(F.concat(F.lit("id:"), "order_id"))
    states = lines.where("order_date is not null").withColumn("_order", order)
    arrived = Window.partitionBy("_order").orderBy("received_at", "batch_id", "line_no")
    states = states.withColumn("_next", F.lead("received_at").over(arrived)).where(F.col("order_status") == COMPLETED)
    told_at = F.col("order_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {REPORT_HOUR} HOURS")
    reported = (F.col("received_at") <= told_at) & (F.col("_next").isNull() | (F.col("_next") > told_at))
    final = F.col("_next").isNull()
    price = F.coalesce(units(_known("price")), F.lit(0))
    return (
        states.where(reported | final)
        .groupBy("order_date")
        .agg(
            F.count_if(reported).alias("reported_orders"),
            F.sum(F.when(reported, price).otherwise(0)).alias("_reported"),
            F.count_if(final).alias("final_orders"),
            F.sum(F.when(final, price).otherwise(0)).alias("_final"),
        )
        .select(
            "order_date", "reported_orders", units_to_double("_reported").alias("reported_revenue"),
            "final_orders", units_to_double("_final").alias("final_revenue"),
            units_to_double(F.col("_final") - F.col("_reported")).alias("revenue_change"),
        )
    )


SUITE_VALUES = {
    "total_orders": "bigint", "total_revenue": "double", "avg_order_value": "double",
    "avg_rating": "double", "cancelled_orders": "bigint", "percentage": "double",
}


def daily_report_suite(cube: DataFrame) -> DataFrame:
    """The seven reports of every date in one table, each with its own limit and order.

    ``cube`` is ``reports.report_cube(orders, "order_date")``. It is read once for each report, so it
    should be stored. Rows without a date are left out.
    """
    cube = cube.where("order_date is not null")
    sums = reports.measure_sums()
    revenue = units_to_double("_price_units").alias("total_revenue")
    price = rounded_mean("_price_units", "_priced", PRICE_DECIMALS).alias("avg_order_value")
    rating = rounded_mean("_rating_units", "_rated", RATING_DECIMALS).alias("avg_rating")

    def completed(group: str) -> DataFrame:
        return cube.where(F.col("order_status") == COMPLETED).groupBy("order_date", group).agg(*sums)

    def top(rows: DataFrame, most: str, group: str) -> DataFrame:
        order = Window.partitionBy("order_date").orderBy(F.col(most).desc_nulls_last(), F.col(group).asc_nulls_last())
        return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= reports.TOP_K)

    def told(report: str, rows: DataFrame, group: Column | str, *values: Column | str) -> DataFrame:
        found = rows.select("order_date", F.lit(report).alias("report"), (F.col(group) if isinstance(group, str) else group).cast("string").alias("group_value"), *values)
        missing = {name: F.lit(None).cast(kind) for name, kind in SUITE_VALUES.items() if name not in found.columns}
        return found.withColumns(missing).select("order_date", "report", "group_value", *SUITE_VALUES)

    statuses = cube.groupBy("order_date", "order_status").agg(F.sum("_rows").alias("total_orders"))
    share = rounded_pct("total_orders", F.sum("total_orders").over(Window.partitionBy("order_date"))).alias("percentage")
    cancelled = F.sum(F.when(F.col("order_status") == CANCELLED, F.col("_rows")).otherwise(0)).alias("cancelled_orders")
    rates = cube.groupBy("order_date", "restaurant_name").agg(F.sum("total_orders").alias("total_orders"), cancelled)
    rates = rates.where(F.col("total_orders") >= reports.MIN_ORDERS_FOR_RATE)
    rates = rates.withColumn("percentage", rounded_pct("cancelled_orders", "total_orders"))
    day_type = F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    parts = [
        told("top_restaurants", top(completed("restaurant_name"), "_price_units", "restaurant_name"), "restaurant_name", "total_orders", revenue, price, rating),
        told("status_distribution", statuses, "order_status", "total_orders", share),
        told("peak_hours", top(completed("order_hour"), "total_orders", "order_hour"), "order_hour", "total_orders", price),
        told("weekend_vs_weekday", completed("is_weekend"), day_type, "total_orders", revenue, price),
        told("price_bucket_volume", completed("price_bucket").where("price_bucket is not null"), "price_bucket", "total_orders", revenue),
        told("cancellation_rate", top(rates, "percentage", "restaurant_name"), "restaurant_name", "total_orders", "cancelled_orders", "percentage"),
        told("city_revenue", completed("city"), "city", "total_orders", revenue, rating),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every
