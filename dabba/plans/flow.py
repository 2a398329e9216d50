"""The whole batch flow: ingest, transform, load, audit and report, sharing one work folder.

Each stage reads what the previous stage wrote, so a stage can be rerun on its own and a
failure never leaves half-computed state in memory. Layout under ``work_dir``::

    zones/zone=landing/batch_id=...      clean lines, unmasked
    zones/zone=quarantine/batch_id=...   dirty lines, unchanged
    transformed/batch_id=...             order rows, one per order id per batch
    table/order_date=...                 the keyed order table
    reports/<report>                     the seven reports
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.plans import reports, warehouse
from dabba.plans.ingest import run_ingest
from dabba.plans.transform import run_transform
from dabba.schema import DEFAULT_TS_FORMAT

log = logging.getLogger(__name__)


@dataclass
class Staged:
    """What the ingest and transform stages produced."""

    work_dir: str
    ingest_report: DataFrame
    transformed: DataFrame
    transform_report: DataFrame
    header_batches: list[str]

    @property
    def zones(self) -> str:
        return f"{self.work_dir}/zones"

    @property
    def transformed_zone(self) -> str:
        return f"{self.work_dir}/transformed"

    @property
    def table(self) -> str:
        return f"{self.work_dir}/table"


def ingest_and_transform(
    spark: SparkSession, feed: DataFrame, headers: DataFrame, work_dir: str,
    fmt: str = DEFAULT_TS_FORMAT,
) -> Staged:
    zones_root = f"{work_dir}/zones"
    ingest_report = run_ingest(spark, feed, headers, zones_root)
    transformed, transform_report = run_transform(spark, zones_root, f"{work_dir}/transformed", fmt)
    batches = sorted(r["batch_id"] for r in headers.select("batch_id").collect())
    return Staged(work_dir, ingest_report, transformed, transform_report, batches)


def load_staged(
    spark: SparkSession, staged: Staged, initial: DataFrame, headers: DataFrame,
    loaded_at: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, dict[str, bool]]:
    """Create the table from ``initial`` if absent and load the staged batches into it."""
    warehouse.create_table(spark, staged.table, initial)
    stamps = loaded_at if loaded_at is not None else warehouse.default_loaded_at(headers)
    table, deltas, decision = warehouse.load_batches(
        spark, staged.transformed, staged.table, staged.header_batches, stamps, staged.work_dir
    )
    audit = reports.load_audit(table).first()
    log.info("load audit: %s", audit.asDict() if audit else None)
    return table, deltas, decision


def full_run(
    spark: SparkSession, feed: DataFrame, headers: DataFrame, initial: DataFrame, work_dir: str,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Raw feed to loaded table and the seven reports; returns the table and the reports."""
    staged = ingest_and_transform(spark, feed, headers, work_dir)
    table, _, _ = load_staged(spark, staged, initial, headers)
    _, delivered = reports.report_suite(spark, table, f"{work_dir}/reports")
    return table, delivered


def batch_reconciliation(
    spark: SparkSession, feed: DataFrame, headers: DataFrame, initial: DataFrame, work_dir: str,
) -> DataFrame:
    """Every line of every batch accounted for: clean, dirty, duplicate and loaded counts."""
    staged = ingest_and_transform(spark, feed, headers, work_dir)
    deltas, _ = warehouse.plan_load(spark, staged.transformed, initial, staged.header_batches, work_dir)
    ing = staged.ingest_report.select(
        "batch_id", F.col("total_rows").alias("lines"), "clean_rows", "dirty_rows",
        (F.size("missing_columns") == 0).alias("accepted"),
    )
    tr = staged.transform_report.select("batch_id", F.col("rows").alias("_rows"))
    ld = deltas.select("batch_id", F.col("new_rows").alias("loaded_rows"))
    return (
        ing.join(tr, "batch_id", "left")
        .join(ld, "batch_id", "left")
        .select(
            "batch_id",
            "lines",
            "accepted",
            F.col("clean_rows").alias("clean_lines"),
            F.col("dirty_rows").alias("dirty_lines"),
            (F.col("clean_rows") - F.coalesce("_rows", F.lit(0))).alias("duplicates_removed"),
            F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        )
    )
