"""Running positions within groups, and rank thresholds, without one task per group.

A window over a whole group puts the group into one task. Here each group is cut into hash
buckets: rows are summed inside their bucket, and the few bucket totals are summed across
buckets, so a group that holds a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def running_start(
    df: DataFrame,
    group: list[str],
    order: list[str],
    amount: str | None = None,
    name: str = "start",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before each row of its group.

    Without ``amount`` every row counts one, so ``name`` numbers the rows gaplessly from 0.
    ``order`` decides the order inside a bucket; rows equal in all of ``order`` are
    interchangeable. ``group`` columns must not be null. ``df`` is read twice, so it should be
    cheap to read (a stored table of few columns).
    """
    each = F.col(amount) if amount else F.lit(1)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*group, "_bucket"]
    before = (Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*keys).agg(F.sum(each).alias("_total"))
    across = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(*before)
    offsets = totals.select(*keys, F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*before)
    return (
        dealt.withColumn("_inside", F.coalesce(F.sum(each).over(inside), F.lit(0)))
        .join(offsets, keys)
        .withColumn(name, F.col("_inside") + F.col("_offset"))
        .drop("_inside", "_offset", "_bucket")
    )


def kth_largest(df: DataFrame, value: str, k: int) -> float | None:
    """The ``k``-th largest value of a double column; None if there are fewer than ``k``.

    Counts values in ever finer bins, each time only inside the bin that holds the wanted
    rank, so one task never sorts all values. The driver receives one bin per step.
    """
    if k < 1:
        return None
    low, width, left = None, 2.0**10, k
    values = df.select(F.col(value).cast("double").alias("v")).where("v is not null")
    while width > 2.0**-30:
        inside = values
        if low is not None:
            inside = values.where((F.col("v") >= low) & (F.col("v") < low + width))
            width /= 2.0**10
        bins = inside.groupBy(F.floor(F.col("v") / width).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("most")
        )
        down = Window.orderBy(F.desc("bin"))
        hit = (
            bins.withColumn("upto", F.sum("n").over(down))
            .where(F.col("upto") >= left)
            .orderBy(F.desc("bin"))
            .first()
        )
        if hit is None:
            return None
        left -= hit["upto"] - hit["n"]
        if hit["least"] == hit["most"] or left == hit["n"]:
            return hit["least"]
        low = hit["bin"] * width
    return hit["least"]


def uniform(*parts: Column | str) -> Column:
    """A repeatable number in (0, 1) drawn from a hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + F.lit(0.5)) * F.lit(2.0**-53)
