"""Gapless places of rows in sorted groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.storage import stored


def with_positions(rows: DataFrame, group: str, order: list[Column | str]) -> DataFrame:
    """Add ``position``, a row's place in its group from 0, and ``members``, the group's size.

    Rows are dealt to tasks by ranges of (``group``, ``order``), so a group that holds a third of all
    rows is sorted by many tasks, each streaming its range; only one count for each group and task is
    summed up in a window. Rows equal in ``group`` and ``order`` are interchangeable. ``rows`` is read
    twice, so it should be stored; ``group`` must not be null.
    """
    sorted_rows = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    placed = stored(sorted_rows.withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    runs = placed.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group,
        "_task",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("members"),
    )
    placed = placed.join(runs, [group, "_task"]).withColumn("position", F.col("_at") + F.col("_shift"))
    return placed.drop("_at", "_task", "_shift")
