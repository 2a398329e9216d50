"""Ingest: check each batch's header, route its lines and land clean and dirty lines.

Repeated lines are removed, lines of a batch are brought into few tasks unless they already lie so, and
one write fills both zones. Per-batch counts are then read
back from the written folders, so the feed is not scanned a second time for them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.operators.quality import dirty_flag, dirty_rate, schema_check
from dabba.plans import zones
from dabba.schema import DIRTY_ALERT_PCT, FEED_COLUMNS
from dabba.sources.feed import accepted_lines

log = logging.getLogger(__name__)


def flag_accepted_lines(feed: DataFrame, headers: DataFrame) -> DataFrame:
    """Typed, distinct lines of accepted batches with their zone (landing or quarantine)."""
    lines = accepted_lines(feed, headers, by_range=True)
    zone = F.when(dirty_flag(), F.lit(zones.QUARANTINE)).otherwise(F.lit(zones.LANDING))
    return lines.withColumn("zone", zone)


def batch_line_counts(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Distinct lines per batch, for the given batches only (two columns are read)."""
    return (
        feed.select("batch_id", "line_no")
        .join(batches, "batch_id", "left_semi")
        .distinct()
        .groupBy("batch_id")
        .agg(F.count("*").alias("lines"))
    )


def ingest_report(
    checks: DataFrame, zone_counts: DataFrame, refused_lines: DataFrame,
    threshold: float = DIRTY_ALERT_PCT,
) -> DataFrame:
    """One row per received batch: totals, clean and dirty lines, dirty share and alert."""
    j = checks.join(zone_counts, "batch_id", "left").join(refused_lines, "batch_id", "left")
    acc = F.col("accepted")
    clean = F.when(acc, F.coalesce("clean_rows", F.lit(0))).otherwise(F.lit(0)).cast("long")
    dirty = F.when(acc, F.coalesce("dirty_rows", F.lit(0))).otherwise(F.lit(0)).cast("long")
    total = F.when(acc, clean + dirty).otherwise(F.coalesce("lines", F.lit(0))).cast("long")
    shaped = j.select(
        "batch_id",
        total.alias("total_rows"),
        clean.alias("clean_rows"),
        dirty.alias("dirty_rows"),
        "missing_columns",
        acc.alias("_accepted"),
    )
    pct, alert = dirty_rate("total_rows", "dirty_rows", threshold)
    return shaped.select(
        "batch_id",
        "total_rows",
        "clean_rows",
        "dirty_rows",
        F.when(F.col("_accepted"), pct).alias("dirty_pct"),
        F.when(F.col("_accepted"), alert).otherwise(F.lit(False)).alias("alert"),
        "missing_columns",
    )


def run_ingest(
    spark: SparkSession,
    feed: DataFrame,
    headers: DataFrame,
    zones_root: str,
    threshold: float = DIRTY_ALERT_PCT,
) -> DataFrame:
    """Land every accepted batch and return the per-batch ingest report.

    A batch whose header lacks required columns is refused whole: nothing of it is landed and
    its report row names the missing columns. Each accepted batch gets a quarantine folder,
    empty when it has no dirty lines. Batches above ``threshold`` percent dirty are logged as
    alerts; the run continues.
    """
    checks = schema_check(headers)
    flagged = flag_accepted_lines(feed, headers)
    zones.write_batches(flagged.select(*FEED_COLUMNS, "zone"), zones_root, ("zone", "batch_id"))

    written = spark.read.schema(zones.ZONES_SCHEMA).parquet(zones_root).where(zones.IS_LINE).select("zone", "batch_id")
    zone_counts = written.groupBy("batch_id").agg(
        F.count_if(F.col("zone") == zones.LANDING).alias("clean_rows"),
        F.count_if(F.col("zone") == zones.QUARANTINE).alias("dirty_rows"),
    )
    refused = checks.where(~F.col("accepted")).select("batch_id")
    report = ingest_report(checks, zone_counts, batch_line_counts(feed, refused), threshold)
    # One row per batch file: settled once, kept as the zone's ingest log.
    rows = report.collect()
    report = spark.createDataFrame(rows, report.schema)
    report.coalesce(1).write.mode("overwrite").parquet(f"{zones_root}/_reports/ingest")

    for row in rows:
        if row["missing_columns"]:
            missing = ", ".join(row["missing_columns"])
            log.error("batch %s refused: missing columns %s", row["batch_id"], missing)
            continue
        if row["alert"]:
            log.warning(
                "batch %s: %.2f%% dirty, above %s%%", row["batch_id"], row["dirty_pct"], threshold
            )
    spotless = [(row["batch_id"],) for row in rows if not row["missing_columns"] and row["dirty_rows"] == 0]
    if spotless:
        nothing = zones.empty_batches(spark.createDataFrame(spotless, "batch_id string"))
        zones.write_batches(nothing, zones.zone_path(zones_root, zones.QUARANTINE))
    return report
