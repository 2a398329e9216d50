"""The keyed order table on plain Parquet, partitioned by ``order_date``.

Loading is insert-or-refuse: a batch holding an ``order_id`` already stored (in the table, or
in an earlier accepted batch of the same run) is refused whole. Batches are decided in
ascending ``batch_id`` without one job per batch:

1. one semi-join of the batches' keys with the table's key column finds batches that clash
   with stored rows;
2. ids held by two or more batches (usually a small share) are written once to the shared
   folder;
3. Spark reduces them to one row per batch, and one pass in batch order settles the rest: a
   batch is refused when an earlier batch that holds one of its ids is accepted.

The decisions are per-batch metadata; rows are then appended in one partitioned write. The
table is checked before any write, so a refused batch leaves it unchanged. One writer at a
time is assumed, since check-then-append on Parquet is not atomic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from dabba.operators.cleaning import to_table_rows
from dabba.operators.repeats import listed_keys, repeated_keys, split_repeats
from dabba.schema import TABLE_COLUMNS, TABLE_SCHEMA
from dabba.sources.tables import read_orders_table


# Table ---------------------------------------------------------------------------------


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(TABLE_SCHEMA).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def write_partitioned(df: DataFrame, path: str, mode: str, by_date: bool = False) -> None:
    """Write order rows partitioned by date, a few files per date, sorted by restaurant.

    The rebalance hashes rows on ``order_date``; adaptive execution merges small dates into
    one task and splits a busy date across several, so each date gets few files. Rows are
    sorted by restaurant within each file, which lets restaurant filters skip row groups.
    Rows read from files that are already partitioned so (``by_date``) stay in the tasks that read them.
    """
    rows = df.select(*TABLE_COLUMNS)
    (
        (rows if by_date else rows.hint("rebalance", "order_date"))
        .sortWithinPartitions("order_date", "restaurant_name")
        .write.mode(mode)
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(path)
    )


def create_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> DataFrame:
    """Create the table at ``path`` if absent (from ``initial`` rows, or empty)."""
    if not table_exists(spark, path):
        rows = initial if initial is not None else spark.createDataFrame([], TABLE_SCHEMA)
        write_partitioned(rows, path, "errorifexists")
    return read_orders_table(spark, path)


def partitioned_layout(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Rewrite ``table`` partitioned by date and sorted by restaurant; rows per date.

    Null dates get their own folder. Counts come from the rewritten table's partition
    column, which Spark reads from file metadata.
    """
    write_partitioned(table, path, "overwrite")
    return (
        read_orders_table(spark, path).groupBy("order_date").agg(F.count("*").alias("rows"))
    )


# Batch decisions ------------------------------------------------------------------------


def _batch_keys(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("order_id").isNotNull()).select("batch_id", "order_id")


def _repeated_ids(rows: DataFrame, table: DataFrame) -> DataFrame | None:
    """The ids that come more than once in ``rows`` and ``table`` together (see ``repeated_keys``)."""
    ids = rows.select("order_id").union(table.select("order_id"))
    return repeated_keys(ids.where("order_id is not null"))


def _split_orders(rows: DataFrame, repeated: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Rows whose id may be ``repeated``, and those whose id is not, or is missing.

    If too many ids repeat to tell, all rows are among the first.
    """
    if repeated is None:
        return rows, rows.where("false")
    return split_repeats(rows, ["order_id"], repeated)


def stored_conflicts(rows: DataFrame, table: DataFrame) -> DataFrame:
    """(batch_id, order_id) of batch rows whose non-null id is already stored (exact text).

    Written as stored keys joined to batch keys, the batch side is the build side: when its
    measured size allows, Spark broadcasts it and streams the table's key column through
    without shuffling it; otherwise both sides are shuffled. Stored ids are unique, and the
    final ``distinct`` (over conflicts only) keeps the result exact if they are not.
    """
    stored = table.where(F.col("order_id").isNotNull()).select("order_id")
    return stored.join(_batch_keys(rows), "order_id").select("batch_id", "order_id").distinct()


def key_conflicts(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Conflicting rows with the number of conflicts in their batch."""
    c = stored_conflicts(rows, table)
    per_batch = c.groupBy("batch_id").agg(F.count("*").alias("conflicts_in_batch"))
    return c.join(per_batch, "batch_id").select("batch_id", "order_id", "conflicts_in_batch")


def decide_batches(
    spark: SparkSession,
    rows: DataFrame,
    table: DataFrame,
    batch_ids: list[str],
    work_dir: str,
) -> dict[str, bool]:
    """Accept or refuse each batch, as if loaded one at a time in ascending ``batch_id``.

    ``rows`` holds at most one row per (batch_id, order_id). Returns {batch_id: accepted}.

    Only ids held by two or more batches couple the decisions, and only through the set of
    batches holding them. Spark reduces them to one row per batch, naming the earlier batches that
    it shares an id with; one pass over these rows in batch order settles all batches.
    """
    repeated = _repeated_ids(rows, table)
    rows, table = _split_orders(rows, repeated)[0], _split_orders(table, repeated)[0]
    keys = _batch_keys(rows)
    conflicts_path = f"{work_dir}/_stored_conflicts"
    stored_conflicts(rows, table).write.mode("overwrite").parquet(conflicts_path)
    conflicts = spark.read.schema("batch_id string, order_id string").parquet(conflicts_path)
    refused = {r["batch_id"] for r in conflicts.select("batch_id").distinct().collect()}

    clashing = conflicts.select("order_id").distinct()
    fresh = keys.join(clashing, "order_id", "left_anti")
    holders = (
        fresh.groupBy("order_id")
        .agg(F.array_sort(F.collect_list("batch_id")).alias("holders"))
        .where(F.size("holders") >= 2)
        .select("holders")
        .distinct()
    )
    before = F.transform(
        "holders", lambda b, i: F.struct(b.alias("batch_id"), F.slice("holders", 1, i).alias("earlier"))
    )
    shared = (
        holders.select(F.explode(before).alias("_b"))
        .select("_b.batch_id", F.explode("_b.earlier").alias("earlier"))
        .groupBy("batch_id")
        .agg(F.collect_set("earlier").alias("earlier"))
    )
    earlier = {r["batch_id"]: r["earlier"] for r in shared.collect()}
    accepted: dict[str, bool] = {}
    for b in sorted(batch_ids):
        accepted[b] = b not in refused and not any(accepted.get(m) for m in earlier.get(b, []))
    return accepted


# Loading -------------------------------------------------------------------------------


def default_loaded_at(headers: DataFrame) -> DataFrame:
    """One load stamp per batch: the time its file was received, to the second."""
    return headers.select("batch_id", F.date_trunc("second", "received_at").alias("loaded_at"))


def stamp_rows(transformed: DataFrame, loaded_at: DataFrame) -> DataFrame:
    """Transformed rows in table shape with their batch's load stamp (``batch_id`` kept)."""
    j = transformed.join(loaded_at.withColumnRenamed("loaded_at", "_loaded_at"), "batch_id", "left")
    return to_table_rows(j, F.col("_loaded_at"))


def _batch_sizes(rows: DataFrame) -> dict[str, int]:
    counts = rows.groupBy("batch_id").agg(F.count("*").alias("n"))
    return {r["batch_id"]: r["n"] for r in counts.collect()}


def load_deltas(
    spark: SparkSession, batch_ids: list[str], added: dict[str, int], rows_before: int
) -> DataFrame:
    """Rows before, added and after, per batch in load order."""
    out, before = [], rows_before
    for b in sorted(batch_ids):
        n = added.get(b, 0)
        out.append((b, before, n, before + n))
        before += n
    return spark.createDataFrame(
        out, "batch_id string, rows_before bigint, new_rows bigint, rows_after bigint"
    )


def plan_load(
    spark: SparkSession, transformed: DataFrame, table: DataFrame, header_batches: list[str], work_dir: str
) -> tuple[DataFrame, dict[str, bool]]:
    """What loading the batches would add to ``table``, and which are accepted; the table stays as it is."""
    sizes = _batch_sizes(transformed)
    decision = decide_batches(spark, transformed, table, sorted(sizes), work_dir)
    added = {b: sizes[b] for b, ok in decision.items() if ok}
    deltas = load_deltas(spark, sorted(set(header_batches) | set(sizes)), added, table.count())
    deltas.coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/_reports/load")
    return deltas, decision


def load_batches(
    spark: SparkSession,
    transformed: DataFrame,
    table_path: str,
    header_batches: list[str],
    loaded_at: DataFrame,
    work_dir: str,
) -> tuple[DataFrame, DataFrame, dict[str, bool]]:
    """Append transformed batches to the table in batch order, refusing clashing batches.

    ``header_batches`` lists every received batch (refused headers have no rows and add
    nothing). Returns the table afterwards, the per-batch deltas (also written to
    ``_reports/load`` in ``work_dir``) and the decisions.

    The decisions are stored in ``work_dir`` before the table changes. A load that stopped at any
    point can therefore be called again with the same batches and ``work_dir``: it keeps the
    decisions and appends only the rows that did not reach the table.
    """
    table = read_orders_table(spark, table_path)
    stamped = stamp_rows(transformed, loaded_at)
    mark = f"{work_dir}/_decisions"
    decided = stored_rows(spark, mark, "batch_id string, accepted boolean")
    if decided is None:
        deltas, decision = plan_load(spark, stamped, table, header_batches, work_dir)
        decided = spark.createDataFrame(list(decision.items()), "batch_id string, accepted boolean")
        decided.coalesce(1).write.parquet(mark)
        rows = _accepted_rows(stamped, decided)
    else:
        decision = {r["batch_id"]: r["accepted"] for r in decided.collect()}
        deltas = spark.read.parquet(f"{work_dir}/_reports/load")
        stamps = loaded_at.join(decided.where("accepted"), "batch_id").select("loaded_at").distinct()
        there = table.join(stamps, "loaded_at", "left_semi").select(*TABLE_COLUMNS)
        rows = _accepted_rows(stamped, decided).exceptAll(there)
    if any(decision.values()):
        write_partitioned(rows, table_path, "append")
    return read_orders_table(spark, table_path), deltas, decision


def _accepted_rows(stamped: DataFrame, decided: DataFrame) -> DataFrame:
    return stamped.join(decided.where("accepted"), "batch_id", "left_semi").select(*TABLE_COLUMNS)


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The rows that a finished job wrote to ``path``; None if none did."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def may_be_new(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows with an id that is not ``stored``, of each id only those of its earliest batch.

    This is settled on batch and id alone, so the other rows are dropped where they are read. A few more
    rows may be left, since hashes can agree, and all if there are too many new ids to send around.
    """
    earliest = _batch_keys(rows).join(stored, "order_id", "left_anti").groupBy("order_id").agg(F.min("batch_id").alias("batch_id"))
    listed = listed_keys(earliest.select("batch_id", "order_id"))
    return rows if listed is None else split_repeats(rows, ["batch_id", "order_id"], listed)[0]


def replay_skip_load(
    spark: SparkSession,
    transformed: DataFrame,
    table_path: str,
    loaded_at: DataFrame,
    work_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Append only rows whose id is new: a replay or redelivery adds nothing twice.

    For each non-null id the stored row is the table's if present, else the earliest
    batch's; null ids are always appended. Only rows whose id comes more than once have to be compared;
    those that stay are staged in the shared folder before the append, since they were computed by reading
    the table. Returns the table and, per batch, rows added and skipped.
    """
    table = read_orders_table(spark, table_path)
    stamped = stamp_rows(transformed, loaded_at)
    repeated = _repeated_ids(stamped, table)
    several, alone = _split_orders(stamped, repeated)
    stored = stored_conflicts(several, _split_orders(table, repeated)[0]).select("order_id").distinct()
    stored.write.mode("overwrite").parquet(f"{work_dir}/_stored_ids")
    stored = spark.read.schema("order_id string").parquet(f"{work_dir}/_stored_ids")
    keyed = may_be_new(several.where(F.col("order_id").isNotNull()), stored).join(stored, "order_id", "left_anti")
    first = Window.partitionBy("order_id").orderBy("batch_id")
    new_keyed = keyed.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
    adds = new_keyed.unionByName(several.where(F.col("order_id").isNull()))
    staged = f"{work_dir}/_staged_adds"
    adds.write.mode("overwrite").parquet(staged)
    adds = alone.unionByName(spark.read.schema(adds.schema).parquet(staged))
    write_partitioned(adds, table_path, "append")
    added = adds.groupBy("batch_id").agg(F.count("*").alias("rows_added"))
    report = (
        stamped.groupBy("batch_id").agg(F.count("*").alias("_rows"))
        .join(added, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("rows_added", F.lit(0)).alias("rows_added"),
            (F.col("_rows") - F.coalesce("rows_added", F.lit(0))).alias("rows_skipped"),
        )
    )
    report.write.mode("overwrite").parquet(f"{work_dir}/_reports/replay")
    report = spark.read.schema(report.schema).parquet(f"{work_dir}/_reports/replay")
    return read_orders_table(spark, table_path), report


def upsert_orders(
    spark: SparkSession,
    transformed: DataFrame,
    table_path: str,
    loaded_at: DataFrame,
    work_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Merge batches so each id holds its latest version (greatest batch_id wins).

    Only the date partitions that lose a row are rewritten: their new content is staged in the shared
    folder, then swapped in with a dynamic partition overwrite. Rows of all other dates are appended.
    Returns the table and, per batch, rows inserted and rows that replaced a stored version.
    """
    table = read_orders_table(spark, table_path)
    stamped = stamp_rows(transformed, loaded_at)
    repeated = _repeated_ids(stamped, table)
    several, alone = _split_orders(stamped, repeated)
    held, others = _split_orders(table, repeated)
    keyed = several.where(F.col("order_id").isNotNull())
    by_id = Window.partitionBy("order_id").orderBy(F.col("batch_id").desc())
    latest = keyed.withColumn("_rn", F.row_number().over(by_id)).where("_rn = 1").drop("_rn")
    new = several.where(F.col("order_id").isNull()).unionByName(alone)
    incoming = latest.unionByName(new)

    stored_ids = stored_conflicts(keyed, held).select("order_id").distinct()
    first = Window.partitionBy("order_id").orderBy("batch_id")
    marked = (
        keyed.withColumn("_first", F.row_number().over(first) == 1)
        .join(stored_ids.withColumn("_stored", F.lit(True)), "order_id", "left")
        .withColumn("_replaces", ~F.col("_first") | F.coalesce("_stored", F.lit(False)))
        .select("batch_id", "_replaces")
        .unionByName(new.select("batch_id", F.lit(False).alias("_replaces")))
    )
    counts = marked.groupBy("batch_id").agg(
        F.count_if(~F.col("_replaces")).alias("rows_inserted"),
        F.count_if("_replaces").alias("rows_replaced"),
    )
    # Settled before the table changes: one row per batch.
    report = spark.createDataFrame(
        [tuple(r) for r in counts.collect()],
        "batch_id string, rows_inserted bigint, rows_replaced bigint",
    )
    report.coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/_reports/upsert")

    replaced_ids = latest.select("order_id")
    stored_hit = held.join(replaced_ids, "order_id", "left_semi")
    # Settled before the table changes: one row per date.
    dates = [tuple(r) for r in stored_hit.select("order_date").distinct().collect()]
    stored_dates = spark.createDataFrame(dates, "_d date")
    on_date = F.col("order_date").eqNullSafe(F.col("_d"))
    left_alone = held.join(replaced_ids, "order_id", "left_anti").select(*TABLE_COLUMNS).unionByName(others)
    kept_old = left_alone.join(stored_dates, on_date, "left_semi")
    arrived = incoming.join(stored_dates, on_date, "left_semi")
    new_parts = kept_old.select(*TABLE_COLUMNS).unionByName(arrived.select(*TABLE_COLUMNS))
    staged = f"{work_dir}/_staged_partitions"
    new_parts.write.mode("overwrite").option("compression", "zstd").parquet(staged)
    settled = spark.read.schema(TABLE_SCHEMA).parquet(staged)
    left = settled.select("order_date").distinct()
    emptied = stored_dates.join(left, stored_dates["_d"].eqNullSafe(left["order_date"]), "left_anti").collect()
    write_partitioned(settled, table_path, "overwrite")
    for r in emptied:
        # The overwrite replaces dates that have rows; a date whose last order moved has none.
        day = "__HIVE_DEFAULT_PARTITION__" if r["_d"] is None else r["_d"].isoformat()
        nothing = spark.createDataFrame([], TABLE_SCHEMA).drop("order_date")
        nothing.write.mode("overwrite").parquet(f"{table_path}/order_date={day}")
    write_partitioned(incoming.join(stored_dates, on_date, "left_anti"), table_path, "append")
    return read_orders_table(spark, table_path), report


def resume_after_stop(
    spark: SparkSession,
    transformed: DataFrame,
    table_path: str,
    history_path: str,
    header_checks: DataFrame,
    loaded_at: DataFrame,
    work_dir: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Load only batches the load log does not show as loaded, logging every attempt.

    Outcomes: 'done' (already loaded, skipped), 'refused_header', 'refused_key' or 'loaded'.
    Each attempt appends a row to the log at ``history_path``: status 'loaded' or 'failed'.
    """
    from dabba.sources.tables import read_load_history

    history = read_load_history(spark, history_path)
    loaded = history.where(F.col("status") == "loaded").select("batch_id").distinct()
    done = {r["batch_id"] for r in loaded.collect()}
    checks = {
        r["batch_id"]: r["accepted"]
        for r in header_checks.select("batch_id", "accepted").collect()
    }
    todo = sorted(b for b in checks if b not in done)
    todo_df = spark.createDataFrame([(b,) for b in todo], "batch_id string")
    pending = transformed.join(todo_df, "batch_id", "left_semi")
    started = now or dt.datetime.now().replace(microsecond=0)
    table, deltas, decision = load_batches(spark, pending, table_path, todo, loaded_at, work_dir)
    added = {r["batch_id"]: r["new_rows"] for r in deltas.collect()}
    finished = dt.datetime.now().replace(microsecond=0) if now is None else now

    outcomes, attempts = [], []
    for b in sorted(checks):
        if b in done:
            outcomes.append((b, "done", 0))
            continue
        if not checks[b]:
            outcome = "refused_header"
        elif decision.get(b, True) is False:
            outcome = "refused_key"
        else:
            outcome = "loaded"
        n = added.get(b, 0) if outcome == "loaded" else 0
        outcomes.append((b, outcome, n))
        ok = outcome == "loaded"
        attempts.append((b, started, finished if ok else None, "loaded" if ok else "failed"))
    if attempts:
        spark.createDataFrame(attempts, history.schema).write.mode("append").parquet(history_path)
    return spark.createDataFrame(outcomes, "batch_id string, outcome string, rows_added bigint")


# Rollup --------------------------------------------------------------------------------


def daily_restaurant_rollup(table: DataFrame) -> DataFrame:
    """Completed orders per (order_date, restaurant_name) with exact sums to re-aggregate."""
    from dabba.functions.money import RATING_DECIMALS, PRICE_DECIMALS, units, units_to_double

    return (
        table.where(F.col("order_status") == "completed")
        .groupBy("order_date", "restaurant_name")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.count("price").alias("priced_orders"),
            F.sum(units("price", PRICE_DECIMALS)).alias("_p"),
            F.count("rating").alias("rated_orders"),
            F.sum(units("rating", RATING_DECIMALS)).alias("_r"),
        )
        .select(
            "order_date",
            "restaurant_name",
            "total_orders",
            "priced_orders",
            units_to_double("_p", PRICE_DECIMALS).alias("revenue"),
            "rated_orders",
            units_to_double("_r", RATING_DECIMALS).alias("rating_sum"),
        )
    )


ROLLUP_SCHEMA = (
    "restaurant_name string, total_orders bigint, priced_orders bigint, revenue double, "
    "rated_orders bigint, rating_sum double, order_date date"
)


def refresh_rollup(
    spark: SparkSession, table: DataFrame, rollup_path: str, dates: DataFrame | None = None
) -> DataFrame:
    """Recompute the rollup for ``dates`` (all dates when None) from the order table.

    Only those dates' partitions are rewritten (dynamic partition overwrite); on a table
    partitioned by order_date the recompute reads only those dates.
    """
    source = table
    if dates is not None:
        d = dates.select(F.col("order_date").alias("_d")).distinct()
        source = table.join(d, F.col("order_date").eqNullSafe(F.col("_d")), "left_semi")
    (
        daily_restaurant_rollup(source)
        .hint("rebalance", "order_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(rollup_path)
    )
    return read_rollup(spark, rollup_path)


def read_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    df = spark.read.schema(ROLLUP_SCHEMA).parquet(rollup_path)
    return df.select(
        "order_date", "restaurant_name", "total_orders", "priced_orders", "revenue",
        "rated_orders", "rating_sum",
    )


def top_restaurants_from_rollup(rollup: DataFrame, k: int = 5) -> DataFrame:
    """The top-restaurants report recomputed from the rollup, without scanning orders."""
    from dabba.functions.money import RATING_DECIMALS, PRICE_DECIMALS, units
    from dabba.plans.reports import rank_top_restaurants

    grouped = rollup.groupBy("restaurant_name").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum(units("revenue", PRICE_DECIMALS)).alias("_price_units"),
        F.sum("priced_orders").alias("_priced"),
        F.sum(units("rating_sum", RATING_DECIMALS)).alias("_rating_units"),
        F.sum("rated_orders").alias("_rated"),
    )
    return rank_top_restaurants(grouped, k)
