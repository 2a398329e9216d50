"""An extract of the order table for partners that singles out no small group of customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions.text import strip

LEAST_CUSTOMERS = 10
CELL = ("city", "restaurant_name", "order_date")
# What the rows of a group share, from the finest level to the coarsest.
LEVELS = (CELL, ("city", "restaurant_name", "month"), ("city", "month"))
EXTRACT_COLUMNS = (
    "level", "city", "restaurant_name", "period_start", "food_item", "price_bucket", "order_status", "rating",
)


def _match(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """Join on ``keys``, a null being a value like others; the right side's keys are dropped."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_{k}" for k in keys])


def release_levels(people: DataFrame, least: int) -> DataFrame:
    """The level at which each cell (city, restaurant and date) is released; withheld cells have no row.

    ``people`` has one row per cell and customer. Each level counts only customers of cells that no
    finer level released.
    """
    left, released = people, []
    for level, keys in enumerate(LEVELS, start=1):
        large = left.groupBy(*keys).agg(F.count_distinct("phone").alias("_n")).where(F.col("_n") >= least).drop("_n")
        cells = left.select(*CELL, "month").distinct()
        released.append(_match(cells, large, keys, "left_semi").select(*CELL, F.lit(level).alias("level")))
        left = _match(left, large, keys, "left_anti")
    return reduce(DataFrame.union, released)


def write_extract(
    spark: SparkSession, table: DataFrame, path: str, work_dir: str, least: int = LEAST_CUSTOMERS
) -> tuple[DataFrame, DataFrame]:
    """Write the released orders to ``path``, partitioned by level; returns them and the row counts.

    Orders are grouped by city, restaurant and date; those of groups with fewer than ``least``
    customers by city, restaurant and month; what is left by city and month, without the restaurant.
    Groups that are still too small are withheld. Spellings of a city count as one. The second result
    has one row: ``orders``, ``released`` and ``withheld``.
    """
    rows = table.where(F.col("order_date").isNotNull())
    rows = rows.withColumn("city", F.lower(strip("city"))).withColumn("month", F.trunc("order_date", "month"))
    # Distinct customers per cell: far fewer columns than the orders, and read once for each level.
    people_path = f"{work_dir}/cell_customers"
    rows.select(*CELL, "month", "phone").distinct().write.parquet(people_path)
    levels = release_levels(spark.read.parquet(people_path), least)

    marked = _match(rows, levels, CELL, "inner")
    shaped = marked.withColumn("period_start", F.when(F.col("level") == 1, F.col("order_date")).otherwise(F.col("month")))
    shaped = shaped.withColumn("restaurant_name", F.when(F.col("level") < 3, F.col("restaurant_name")))
    shaped = shaped.select(*EXTRACT_COLUMNS)
    shaped.write.partitionBy("level").parquet(path)
    extract = spark.read.schema(shaped.schema).parquet(path).select(*EXTRACT_COLUMNS)

    orders, released = rows.count(), extract.count()
    counts = spark.createDataFrame(
        [(orders, released, orders - released)], "orders bigint, released bigint, withheld bigint"
    )
    counts.coalesce(1).write.parquet(f"{work_dir}/_reports/extract")
    return extract, counts
