"""Plan shape: pushed filters, pruned scans, partition pruning, top-k, no Python in reports."""

from __future__ import annotations

import os

from dabba.sources.feed import distinct_lines_by_range
from dabba.operators.cleaning import transform_lines
from dabba import jobs
from dabba.plans import reports, warehouse
from dabba.sources import tables


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_reports_stay_in_the_jvm_and_push_filters(spark, sf0001, capsys):
    for name in reports.REPORT_NAMES:
        text = plan_text(getattr(jobs, name)(spark, sf0001), capsys)
        assert "EvalPython" not in text and "PythonUDF" not in text, name
        assert "Sort [" not in text or name in ("status_distribution", "weekend_vs_weekday",
                                               "price_bucket_volume", "city_revenue"), name
    top = plan_text(jobs.top_restaurants(spark, sf0001), capsys)
    assert "TakeOrderedAndProject" in top
    assert "EqualTo(order_status,completed)" in top
    assert "ReadSchema: struct<order_id:string,restaurant_name:string,price:double,order_status:string,rating:double>" in top


def test_daily_report_reads_one_partition(spark, sf0001, scratch, capsys):
    orders = tables.read_orders_table(spark, tables.table_path(sf0001, tables.ORDERS))
    path = os.path.join(scratch, "table")
    warehouse.write_partitioned(orders, path, "overwrite")
    t = tables.read_orders_table(spark, path)
    text = plan_text(reports.daily_report(t, "2023-12-01"), capsys)
    assert "PartitionFilters: [isnotnull(order_date" in text and "2023-12-01" in text


def test_line_jobs_read_only_what_they_use(spark, sf0001, capsys):
    text = plan_text(jobs.price_bucket(spark, sf0001), capsys)
    assert "ReadSchema: struct<batch_id:string,line_no:bigint,price:double>" in text
    text = plan_text(jobs.route_records(spark, sf0001), capsys)
    assert "food_item" not in text.split("ReadSchema")[1].split("\n")[0]


def test_latest_batch_filter_reaches_the_scan(spark, sf0001, capsys):
    text = plan_text(jobs.latest_batch_scan(spark, sf0001), capsys)
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id," in text


def test_lines_are_shuffled_once_at_ingest_and_without_addresses_at_transform(spark, sf001):
    lines = tables.read_feed(spark, tables.table_path(sf001, tables.FEED))
    ingested = distinct_lines_by_range(lines)
    assert ingested._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert ingested.count() == lines.select("batch_id", "line_no").distinct().count()
    plan = transform_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    # Plans are printed from the result down: the city is cut out below the window that drops redeliveries.
    assert plan.index(" AS city#") > plan.index("Window [")
