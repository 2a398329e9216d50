"""One callable per job, taking ``(spark, data_dir)``.

``data_dir`` holds the stored tables as ``<name>.parquet``: ``order_feed``, ``feed_headers``,
``warehouse_orders`` and ``load_history``. Jobs that write (zones, tables, logs) write below a
fresh folder in the cluster's shared folder (``spark.checkpoint.dir``) and return a DataFrame
over what they wrote or computed. Nothing is collected to the driver except per-batch
metadata and single values.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.operators import cleaning, estimates, profiling, quality
from dabba.plans import reports
from dabba.sources import feed as feed_src
from dabba.sources import tables

log = logging.getLogger(__name__)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_orders_table(spark, tables.table_path(data_dir, tables.ORDERS))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feed(spark, tables.table_path(data_dir, tables.FEED))


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_headers(spark, tables.table_path(data_dir, tables.HEADERS))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_load_history(spark, tables.table_path(data_dir, tables.LOAD_HISTORY))


# Reports over the order table -------------------------------------------------------------


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five restaurants with the most completed-order revenue."""
    return reports.top_restaurants(_orders(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage share of each stored order status."""
    return reports.status_distribution(_orders(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hours of day with the most completed orders and their average value."""
    return reports.peak_hours(_orders(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, revenue and average value on weekend days against weekdays."""
    return reports.weekend_vs_weekday(_orders(spark, data_dir))


def price_bucket_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders and revenue per price band (orders without a band left out)."""
    return reports.price_bucket_volume(_orders(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five restaurants with at least ten orders and the highest cancelled share."""
    return reports.cancellation_rate(_orders(spark, data_dir))


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, revenue and average rating for every stored city value."""
    return reports.city_revenue(_orders(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the order table: size, restaurants, average value, date range."""
    return reports.load_audit(_orders(spark, data_dir))


def daily_report(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """Top restaurants for one order date (default: the latest).

    The date filter reaches the table's scan, which reads one partition of a table laid out by date.
    """
    orders = _orders(spark, data_dir)
    if report_date is None:
        report_date = orders.agg(F.max("order_date")).first()[0]
    return reports.daily_report(orders, report_date)


def daily_report_suite(spark: SparkSession, data_dir: str, report_date=None) -> DataFrame:
    """All seven reports for one order date, or for every date of the table.

    The filter on one date reaches the table's scan; either way the table is scanned once.
    """
    from dabba.plans import history
    from dabba.session import new_work_dir

    orders = _orders(spark, data_dir)
    if report_date is not None:
        orders = reports.for_date(orders, report_date)
    path = f"{new_work_dir(spark, 'daily_report_suite')}/cube"
    reports.report_cube(orders, "order_date").write.parquet(path)
    return history.daily_report_suite(spark.read.parquet(path))


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, revenue, cancellations, rating and rank of every restaurant, with changes."""
    from dabba.plans import history

    return history.restaurant_scorecard(replay_skip_load(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each monthly cohort order again in later months, and what they spend."""
    from dabba.plans import history

    return history.customer_retention(replay_skip_load(spark, data_dir))


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per date as known at 23:00 of that date, against its final value."""
    from dabba.plans import history

    lines = _clean_accepted(spark, data_dir, ("order_id", "order_timestamp", "received_at"))
    return history.report_restatement(cleaning.derive_time_features(lines))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seven reports, each delivered under the run's work folder."""
    from dabba.session import new_work_dir

    counts, _ = reports.report_suite(
        spark, _orders(spark, data_dir), f"{new_work_dir(spark, 'report_suite')}/reports"
    )
    return counts


# Analyst SQL over the order table: revenue and orders per month and status.
MONTHLY_STATUS_SQL = """
SELECT date_trunc('MONTH', order_date) AS month, order_status,
       count(*) AS orders, round(sum(price), 2) AS revenue
FROM orders
GROUP BY 1, 2
ORDER BY 1, 2
"""


def sql_query(spark: SparkSession, data_dir: str, sql: str = MONTHLY_STATUS_SQL) -> DataFrame:
    """Analyst SQL over the order table, visible as the view ``orders``."""
    return reports.sql_query(spark, _orders(spark, data_dir), sql)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City values that differ only by case or padding and so split the city report."""
    return profiling.city_spelling_variants(_orders(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers (phone tokens) with two or more orders: orders, completed, restaurants, dates."""
    return profiling.repeat_customers(_orders(spark, data_dir))


def partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the order table by date, sorted by restaurant; rows per date."""
    from dabba.plans import warehouse
    from dabba.session import new_work_dir

    path = f"{new_work_dir(spark, 'partitioned_layout')}/table"
    return warehouse.partitioned_layout(spark, _orders(spark, data_dir), path)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-restaurant rollup of completed orders, stored by date."""
    from dabba.plans import warehouse
    from dabba.session import new_work_dir

    path = f"{new_work_dir(spark, 'revenue_rollup')}/rollup"
    return warehouse.refresh_rollup(spark, _orders(spark, data_dir), path)


# Feed: scans, validation and line-level transforms -----------------------------------------


def scan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed lines, one per line, header-absent columns and missing-value tokens as null."""
    return feed_src.scan_feed(_feed(spark, data_dir), _headers(spark, data_dir))


def latest_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the most recent batch only."""
    return feed_src.latest_batch_scan(_feed(spark, data_dir), _headers(spark, data_dir))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch file: missing required columns, extra columns, accepted or refused.

    An error is logged for each refused batch, naming its missing columns.
    """
    checks = quality.schema_check(_headers(spark, data_dir))
    for row in checks.where("not accepted").collect():
        log.error("batch %s refused: missing columns %s", row["batch_id"], ", ".join(row["missing_columns"]))
    return checks


# Columns the quarantine rules read.
RULE_INPUTS = ("price", "order_status", "rating", "customer_name", "phone", "address")


def _lines(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Distinct lines with missing-value tokens and NaN as null (no header needed)."""
    return feed_src.normalise_missing(feed_src.raw_lines(_feed(spark, data_dir), columns))


def _accepted(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return feed_src.accepted_lines(_feed(spark, data_dir), _headers(spark, data_dir), columns=columns)


def _clean_accepted(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Clean lines of accepted batches; the rule inputs are always kept for the filter."""
    if columns is not None:
        columns = tuple(dict.fromkeys(tuple(columns) + RULE_INPUTS))
    clean, _ = quality.split_clean_dirty(_accepted(spark, data_dir, columns))
    return clean


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line flagged clean or dirty under the quarantine rules.

    The lines themselves are delivered in the run's folder, clean ones under ``dirty=false`` and
    dirty ones under ``dirty=true``.
    """
    from dabba.session import new_work_dir

    path = f"{new_work_dir(spark, 'route_records')}/lines"
    quality.route_records(_lines(spark, data_dir)).write.partitionBy("dirty").parquet(path)
    told = spark.read.schema("batch_id string, line_no bigint, dirty boolean").parquet(path)
    return told.select("batch_id", "line_no", "dirty")


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarantined line of an accepted batch with the rules it broke."""
    return quality.quarantine_reasons(_accepted(spark, data_dir, ("order_id",) + RULE_INPUTS))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per batch and broken rule."""
    lines = _accepted(spark, data_dir, ("order_id",) + RULE_INPUTS)
    return quality.quarantine_summary(quality.quarantine_reasons(lines))


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """First clean line per order id and batch, with the redeliveries removed per batch."""
    return cleaning.dedup_orders(_clean_accepted(spark, data_dir, ("order_id",) + RULE_INPUTS))


def standardise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped, title-cased restaurant and dish names and lower-cased statuses per line."""
    lines = feed_src.raw_lines(_feed(spark, data_dir), ("restaurant_name", "food_item", "order_status"))
    return cleaning.standardise_text(lines).select(
        "batch_id", "line_no", "restaurant_name", "food_item", "order_status"
    )


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked name, phone token and city per line; the address is dropped."""
    lines = feed_src.raw_lines(_feed(spark, data_dir), ("customer_name", "phone", "address"))
    return cleaning.mask_pii(lines).select("batch_id", "line_no", "customer_name", "phone", "city")


def derive_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed order time with hour, date and weekend flag per line."""
    lines = feed_src.raw_lines(_feed(spark, data_dir), ("order_timestamp",))
    return cleaning.derive_time_features(lines).select(
        "batch_id", "line_no", "order_timestamp", "order_hour", "order_date", "is_weekend"
    )


def price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed price band per line."""
    lines = feed_src.raw_lines(_feed(spark, data_dir), ("price",))
    return cleaning.add_price_bucket(lines).select("batch_id", "line_no", "price", "price_bucket")


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("order_id",) + RULE_INPUTS
    return cleaning.keep_first_per_order(_clean_accepted(spark, data_dir, cols))


def impute_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept orders' ratings with missing ones filled by the exact batch median."""
    kept = cleaning.kept_ratings(_clean_accepted(spark, data_dir, ("order_id",)))
    return cleaning.impute_rating(kept).select(
        "batch_id", "order_id", "rating", "batch_median"
    )


def _transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.transform_lines(_clean_accepted(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered on two or more lines, with batches and distinct payloads."""
    return profiling.duplicate_deliveries(feed_src.raw_lines(_feed(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines, timed lines, lines later than a day, longest delay."""
    lines = feed_src.raw_lines(_feed(spark, data_dir), ("order_timestamp", "received_at"))
    return profiling.late_arrivals(lines)


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per batch and order column, to watch completeness over time."""
    return profiling.feed_null_profile(feed_src.raw_lines(_feed(spark, data_dir)))


def restaurant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw restaurant spellings that standardisation merges into one name."""
    lines = feed_src.raw_lines(_feed(spark, data_dir), ("restaurant_name",))
    return profiling.restaurant_name_variants(lines)


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose clean deliveries carry different statuses, first and last."""
    clean, _ = quality.split_clean_dirty(_lines(spark, data_dir, ("order_id", "received_at") + RULE_INPUTS))
    return profiling.status_changes(clean)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and estimated distinct customers per restaurant."""
    return estimates.approx_distinct_customers(_transformed(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and estimated median and 90th-percentile price per city."""
    return estimates.approx_price_quantiles(_transformed(spark, data_dir))


def approx_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows and estimated median rating per batch."""
    kept = cleaning.kept_ratings(_clean_accepted(spark, data_dir, ("order_id",)))
    return estimates.approx_rating_median(kept)


def rating_model_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ratings filled from rated orders of the same restaurant, dish, band and hour."""
    from dabba.operators import model

    return model.rating_model_impute(cleaning.shape_rows(_clean_accepted(spark, data_dir)))


def rating_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the rating model against the batch median."""
    from dabba.operators import model

    return model.holdout_error(cleaning.shape_rows(_clean_accepted(spark, data_dir)))


def load_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch in the load log: attempts, failures, whether and when it loaded."""
    return profiling.load_history_summary(_load_history(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed orders whose id is already stored, with conflicts per batch."""
    from dabba.plans import warehouse

    return warehouse.key_conflicts(_transformed(spark, data_dir), _orders(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily orders per restaurant for four weeks, as known four weeks before the last order."""
    from dabba.operators import demand

    return demand.forecast_orders(_orders(spark, data_dir))


def restaurant_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five restaurants per customer that they haven't tried, best first."""
    from dabba.operators import recommend

    return recommend.recommend_restaurants(_orders(spark, data_dir))


# Jobs that write zones and tables ----------------------------------------------------------


def _staged(spark: SparkSession, data_dir: str, name: str):
    from dabba.plans import flow
    from dabba.session import new_work_dir

    return flow.ingest_and_transform(
        spark, _feed(spark, data_dir), _headers(spark, data_dir), new_work_dir(spark, name)
    )


def ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every accepted batch's clean and dirty lines; per-batch dirty share and alert."""
    from dabba.plans.ingest import run_ingest
    from dabba.session import new_work_dir

    root = f"{new_work_dir(spark, 'ingest_batches')}/zones"
    return run_ingest(spark, _feed(spark, data_dir), _headers(spark, data_dir), root)


def transform_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then write every batch's transformed order rows; returns those rows."""
    return _staged(spark, data_dir, "transform_batches").transformed


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, transform and load every batch in order, refusing batches with stored ids."""
    from dabba.plans import flow

    staged = _staged(spark, data_dir, "load_batches")
    table, _, _ = flow.load_staged(spark, staged, _orders(spark, data_dir), _headers(spark, data_dir))
    return table


def load_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, added and after for each batch of a full load, which is only planned here."""
    from dabba.plans import warehouse

    staged = _staged(spark, data_dir, "load_delta")
    deltas, _ = warehouse.plan_load(
        spark, staged.transformed, _orders(spark, data_dir), staged.header_batches, staged.work_dir
    )
    return deltas


def replay_skip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch but skip rows whose id is stored, so replays add nothing twice."""
    from dabba.plans import warehouse

    staged = _staged(spark, data_dir, "replay_skip_load")
    warehouse.create_table(spark, staged.table, _orders(spark, data_dir))
    table, _ = warehouse.replay_skip_load(
        spark, staged.transformed, staged.table,
        warehouse.default_loaded_at(_headers(spark, data_dir)), staged.work_dir,
    )
    return table


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines after their status text is cleaned; recovered orders join the order table."""
    from dabba.plans import replay, warehouse

    staged = _staged(spark, data_dir, "quarantine_replay")
    warehouse.create_table(spark, staged.table, _orders(spark, data_dir))
    stamps = warehouse.default_loaded_at(_headers(spark, data_dir))
    warehouse.replay_skip_load(spark, staged.transformed, staged.table, stamps, staged.work_dir)
    return replay.replay_quarantine(spark, staged.zones, staged.table, stamps, staged.work_dir)


def _loaded_and_harmonised(spark: SparkSession, data_dir: str, name: str):
    """The staged batches, loaded into a table whose customers and cities were then harmonised."""
    from dabba.plans import customers, warehouse

    staged = _staged(spark, data_dir, name)
    warehouse.create_table(spark, staged.table, _orders(spark, data_dir))
    stamps = warehouse.default_loaded_at(_headers(spark, data_dir))
    warehouse.replay_skip_load(spark, staged.transformed, staged.table, stamps, staged.work_dir)
    table, _ = customers.harmonise(spark, staged.table, _feed(spark, data_dir), staged.work_dir)
    return staged, table


def harmonise_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded table with one phone token per customer and one spelling per city."""
    return _loaded_and_harmonised(spark, data_dir, "harmonise_orders")[1]


def forget_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers not seen for half a year, whose data was removed from the zones and the table."""
    from dabba.plans import customers

    staged, _ = _loaded_and_harmonised(spark, data_dir, "forget_customers")
    today = _feed(spark, data_dir).agg(F.to_date(F.max("received_at"))).first()[0]
    return customers.forget(spark, staged.zones, staged.transformed_zone, staged.table, today, staged.work_dir)


def anonymous_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders released to partners, in groups of at least ten customers."""
    from dabba.plans import extract
    from dabba.session import new_work_dir

    work = new_work_dir(spark, "anonymous_extract")
    released, _ = extract.write_extract(spark, _orders(spark, data_dir), f"{work}/extract", work)
    return released


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every batch so each order id holds its latest version."""
    from dabba.plans import warehouse

    staged = _staged(spark, data_dir, "upsert_orders")
    warehouse.create_table(spark, staged.table, _orders(spark, data_dir))
    table, _ = warehouse.upsert_orders(
        spark, staged.transformed, staged.table,
        warehouse.default_loaded_at(_headers(spark, data_dir)), staged.work_dir,
    )
    return table


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only batches the load log does not show as loaded, logging each attempt."""
    from dabba.plans import flow, warehouse
    from dabba.session import new_work_dir

    headers = _headers(spark, data_dir)
    done = _load_history(spark, data_dir).where("status = 'loaded'").select("batch_id").distinct()
    staged = flow.ingest_and_transform(
        spark,
        _feed(spark, data_dir).join(done, "batch_id", "left_anti"),
        headers.join(done, "batch_id", "left_anti"),
        new_work_dir(spark, "resume_after_stop"),
    )
    warehouse.create_table(spark, staged.table, _orders(spark, data_dir))
    history_path = f"{staged.work_dir}/load_history"
    _load_history(spark, data_dir).write.mode("overwrite").parquet(history_path)
    return warehouse.resume_after_stop(
        spark, staged.transformed, staged.table, history_path,
        quality.schema_check(headers), warehouse.default_loaded_at(headers), staged.work_dir,
    )


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every batch accounted for, from feed to table."""
    from dabba.plans import flow
    from dabba.session import new_work_dir

    return flow.batch_reconciliation(
        spark, _feed(spark, data_dir), _headers(spark, data_dir), _orders(spark, data_dir),
        new_work_dir(spark, "batch_reconciliation"),
    )


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow from feed to table and seven reports; returns the top restaurants."""
    from dabba.plans import flow
    from dabba.session import new_work_dir

    _, delivered = flow.full_run(
        spark, _feed(spark, data_dir), _headers(spark, data_dir), _orders(spark, data_dir),
        new_work_dir(spark, "full_run"),
    )
    return delivered["top_restaurants"]


# Streams: the feed's Parquet files read as a stream, run until everything there is consumed.


def _feed_stream(spark: SparkSession, data_dir: str):
    from dabba.streaming.source import feed_stream

    return feed_stream(spark, tables.table_path(data_dir, tables.FEED))


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _store_stream(spark: SparkSession, data_dir: str, work: str, sink) -> None:
    """Run the feed stream to its end, each epoch through ``sink``."""
    writer = _feed_stream(spark, data_dir).writeStream.foreachBatch(sink)
    _run_to_end(writer.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines after dropping redeliveries within a day of the last kept line of an id."""
    from dabba.session import new_work_dir
    from dabba.streaming import dedup

    work = new_work_dir(spark, "stream_dedup")
    _store_stream(spark, data_dir, work, dedup.live_filter(work))
    return dedup.stored_lines(spark, f"{work}/kept")


def stream_dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The redelivery rule over the whole stored feed, to rebuild the deduplicated order history."""
    from dabba.streaming import dedup

    feed = spark.read.parquet(tables.table_path(data_dir, tables.FEED))
    return dedup.kept_lines(feed.select(*dedup.KEPT_COLUMNS))


def stream_dirty_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly dirty share of arriving lines, alerting as soon as an hour passes 30%."""
    from dabba.session import new_work_dir
    from dabba.streaming import monitor

    work = new_work_dir(spark, "stream_dirty_rate")
    _store_stream(spark, data_dir, work, monitor.dirty_rate_sink(f"{work}/flags"))
    return monitor.window_rates(spark, f"{work}/flags")


def stream_restaurant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per restaurant and order hour from the deduplicated stream."""
    from dabba.schema import FEED_COLUMNS
    from dabba.session import new_work_dir
    from dabba.streaming import dedup, monitor

    work, columns = new_work_dir(spark, "stream_restaurant_revenue"), list(FEED_COLUMNS)
    _store_stream(spark, data_dir, work, dedup.line_store(f"{work}/lines", columns))
    kept = dedup.kept_lines(dedup.stored_lines(spark, f"{work}/lines", columns))
    return monitor.revenue(feed_src.normalise_missing(kept).where(~quality.dirty_flag()))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table after the feed was ingested, transformed and loaded as a stream."""
    from dabba.plans import warehouse
    from dabba.session import new_work_dir
    from dabba.streaming.ingest import StreamIngest, start_stream_ingest

    work = new_work_dir(spark, "stream_ingest")
    table = f"{work}/table"
    warehouse.create_table(spark, table, _orders(spark, data_dir))
    ingest = StreamIngest(spark, _headers(spark, data_dir), table, work)
    _run_to_end(start_stream_ingest(ingest, _feed_stream(spark, data_dir), f"{work}/checkpoint"))
    ingest.flush()
    return tables.read_orders_table(spark, table)
