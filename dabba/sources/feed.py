"""The feed as jobs see it: typed lines, missing-value tokens as null, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.operators.repeats import repeated_keys, split_repeats
from dabba.schema import FEED_COLUMNS, NULL_TOKENS, NUMERIC_ORDER_COLUMNS, ORDER_COLUMNS, TEXT_ORDER_COLUMNS


def normalise_missing(lines: DataFrame) -> DataFrame:
    """Text equal to a missing-value token, and NaN numbers, become null.

    Matching is exact (case and spaces matter); other values, padding included, are kept.
    Spark compares NaN as greater than every number, so NaN must not reach the rules.
    """
    cols = []
    for name in lines.columns:
        c = F.col(name)
        if name in TEXT_ORDER_COLUMNS:
            c = F.when(~c.isin(*NULL_TOKENS), c)
        elif name in NUMERIC_ORDER_COLUMNS:
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(name))
    return lines.select(*cols)


KEY_COLUMNS = ("batch_id", "line_no")

# Lines of one batch that are worth a task and a file of their own.
RANGE_LINES = 500_000
# Tasks that may read lines of one batch, on average, before its lines are brought together.
TASKS_PER_BATCH = 3


def _with_keys(columns) -> list[str]:
    cols = list(KEY_COLUMNS)
    for c in columns:
        if c not in cols:
            cols.append(c)
    return cols


def distinct_lines(lines: DataFrame, columns=None) -> DataFrame:
    """One row per (batch_id, line_no), optionally keeping only ``columns`` (plus the key).

    Repeated lines are copies, equal in every column, so a ``distinct`` over the key and any
    other columns keeps exactly one row per line. It plans as a hash aggregate with a
    map-side partial step and no sort; projecting first keeps the shuffle to the columns a
    job reads (a ``distinct`` would otherwise stop column pruning).
    """
    if columns is not None:
        lines = lines.select(*_with_keys(columns))
    return lines.distinct()


def distinct_lines_by_range(lines: DataFrame) -> DataFrame:
    """As ``distinct_lines``, with the lines of a batch together for a write partitioned by batch.

    One shuffle does both: copies agree in batch and line number, so they meet where their batch's
    lines do. A batch is dealt in ranges of ``RANGE_LINES`` line numbers, so a large one is split among
    tasks and a small one gets one file.
    """
    ranged = lines.withColumn("_range", F.floor(F.col("line_no") / RANGE_LINES))
    return ranged.repartition("batch_id", "_range").distinct().drop("_range")


def lie_by_batch(lines: DataFrame) -> bool:
    """Whether the stored lines of a batch lie so close together that few tasks read any one batch."""
    parts = lines.groupBy("batch_id", F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)))
    found = parts.agg(F.count(F.lit(1)).alias("parts"), F.count_distinct("batch_id").alias("batches")).first()
    return found["parts"] <= TASKS_PER_BATCH * found["batches"]


def header_flags(headers: DataFrame) -> DataFrame:
    """Per batch: one presence flag per order column and the decision (all present).

    Computed once per batch file, so lines only test a boolean instead of searching their
    batch's header.
    """
    flags = [F.array_contains("header", c).alias(f"_has_{c}") for c in ORDER_COLUMNS]
    accepted = F.lit(True)
    for c in ORDER_COLUMNS:
        accepted = accepted & F.array_contains("header", c)
    return headers.select("batch_id", *flags, accepted.alias("_accepted"))


def apply_headers(lines: DataFrame, flags: DataFrame, how: str = "left") -> DataFrame:
    """Null out the order columns a batch's header lacks.

    ``flags`` is ``header_flags`` output, one row per batch file, so Spark broadcasts it when
    its measured size is small and falls back to a shuffle join otherwise (adaptive
    execution then splits a batch that holds a large share of the lines). With
    ``how="left"`` lines of a batch without a header row keep their values; ``how="inner"``
    keeps only batches in ``flags``.
    """
    joined = lines.join(flags, "batch_id", how)
    cols = []
    for name in FEED_COLUMNS:
        c = F.col(name)
        if name in ORDER_COLUMNS:
            c = F.when(F.coalesce(F.col(f"_has_{name}"), F.lit(True)), c)
        cols.append(c.alias(name))
    return joined.select(*cols)


def scan_feed(lines: DataFrame, headers: DataFrame, by_range: bool = False) -> DataFrame:
    """Typed feed lines, one per (batch_id, line_no), with missing values as null."""
    typed = normalise_missing(apply_headers(lines.select(*FEED_COLUMNS), header_flags(headers)))
    return distinct_lines_by_range(typed) if by_range else distinct_lines(typed)


def accepted_lines(
    lines: DataFrame, headers: DataFrame, by_range: bool = False, columns=None
) -> DataFrame:
    """Typed lines of batches whose header carries every required column.

    The header decision is joined before the dedup shuffle, so refused batches never move.
    ``columns`` limits the output (and the shuffle) to what the caller reads.

    ``by_range`` is for a write partitioned by batch. A feed is mostly stored batch after batch; its lines
    then stay in the tasks that read them, and only repeated lines are shuffled.
    """
    ok = header_flags(headers).where("_accepted")
    typed = normalise_missing(apply_headers(lines.select(*FEED_COLUMNS), ok, how="inner"))
    if columns is not None:
        typed = typed.select(*_with_keys(columns))
    if not by_range:
        return distinct_lines(typed)
    repeated = repeated_keys(lines.select(*KEY_COLUMNS)) if lie_by_batch(lines) else None
    if repeated is None:
        return distinct_lines_by_range(typed)
    several, alone = split_repeats(typed, list(KEY_COLUMNS), repeated)
    return alone.unionByName(distinct_lines_by_range(several))


def raw_lines(lines: DataFrame, columns=None) -> DataFrame:
    """Raw feed lines, one per (batch_id, line_no), values exactly as received."""
    return distinct_lines(lines.select(*FEED_COLUMNS), columns)


def latest_batch_id(headers: DataFrame) -> str:
    """Greatest batch stamp among received files (stamps sort by time as plain strings)."""
    row = headers.agg(F.max("batch_id").alias("b")).first()
    if row is None or row["b"] is None:
        raise ValueError("no batch has been received")
    return row["b"]


def latest_batch_scan(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines of the most recent batch only.

    The stamp is resolved first so the filter reaches the Parquet scan as a pushed filter. A
    latest batch without lines gives no rows; it never falls back to an older batch.
    """
    latest = latest_batch_id(headers)
    batch_lines = lines.where(F.col("batch_id") == F.lit(latest))
    return scan_feed(batch_lines, headers.where(F.col("batch_id") == F.lit(latest)))
