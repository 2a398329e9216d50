"""Bring quarantined orders back: clean their status text, and load what the order table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions.text import lower_status
from dabba.operators import cleaning
from dabba.operators.quality import dirty_flag
from dabba.plans import warehouse, zones
from dabba.schema import FEED_COLUMNS
from dabba.sources.tables import read_orders_table

STILL_DIRTY, STORED, REPEATED, RECOVERED = "still_dirty", "already_stored", "repeated", "recovered"


def outcomes(dirty: DataFrame, table: DataFrame) -> DataFrame:
    """Quarantined lines with their status repaired, and what becomes of each.

    A line is still dirty, or its order is already stored, or an earlier line brings the order back, or
    it is recovered. A line without an order id is an order of its own.
    """
    repaired = dirty.withColumn("order_status", lower_status("order_status"))
    repaired = repaired.withColumn("_dirty", dirty_flag())
    able = repaired.where("not _dirty and order_id is not null")
    stored = warehouse.stored_conflicts(able, table).select("order_id").distinct().withColumn("_stored", F.lit(True))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("batch_id", "line_no")) == 1
    known = able.join(stored, "order_id", "left").withColumn(
        "outcome", F.when(F.col("_stored"), STORED).when(first, RECOVERED).otherwise(REPEATED)
    )
    rest = repaired.where("_dirty or order_id is null").withColumn("outcome", F.when(F.col("_dirty"), STILL_DIRTY).otherwise(RECOVERED))
    columns = [*FEED_COLUMNS, "outcome"]
    return known.select(*columns).union(rest.select(*columns))


def replay_quarantine(spark: SparkSession, zones_root: str, table_path: str, loaded_at: DataFrame, work_dir: str) -> DataFrame:
    """Append the recovered orders to the table; one row per quarantined line with its outcome.

    Outcomes are stored below ``work_dir`` before the table changes, by outcome; the still dirty lines
    also stay in the quarantine zone. Missing ratings take the median of their batch.
    """
    dirty = zones.read_zone(spark, zones_root, zones.QUARANTINE)
    path = f"{work_dir}/replayed"
    outcomes(dirty, read_orders_table(spark, table_path)).write.partitionBy("outcome").parquet(path)
    settled = spark.read.schema(f"{dirty.schema.toDDL()}, outcome string").parquet(path)

    back = cleaning.standardise_text(settled.where(F.col("outcome") == RECOVERED).drop("outcome"))
    rows = cleaning.add_price_bucket(cleaning.derive_time_features(cleaning.mask_pii(back)))
    clean = zones.read_zone(spark, zones_root, zones.LANDING)
    medians = cleaning.batch_medians(cleaning.kept_ratings(clean))
    rows = rows.join(medians, "batch_id", "left").withColumn("rating", F.coalesce("rating", "batch_median"))
    warehouse.write_partitioned(warehouse.stamp_rows(rows, loaded_at), table_path, "append")
    return settled.select("batch_id", "line_no", "order_id", "order_status", "outcome")
