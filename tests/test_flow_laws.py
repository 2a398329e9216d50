"""Whole-flow laws on the stored tables: conservation, uniqueness, stream equals batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from dabba import jobs
from dabba.plans import reports


def test_ingest_conserves_lines(spark, sf0001):
    rep = jobs.ingest_batches(spark, sf0001).collect()
    lines = {r["batch_id"]: r["n"] for r in jobs._feed(spark, sf0001).select("batch_id", "line_no").distinct().groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    for r in rep:
        assert r["total_rows"] == lines.get(r["batch_id"], 0)
        if not r["missing_columns"]:
            assert r["clean_rows"] + r["dirty_rows"] == r["total_rows"]
            assert r["alert"] == (r["dirty_pct"] is not None and r["dirty_pct"] > 30)
        else:
            assert (r["clean_rows"], r["dirty_rows"], r["dirty_pct"], r["alert"]) == (0, 0, None, False)


def test_transform_rows_are_unique_per_batch_and_id(spark, sf0001):
    t = jobs.transform_batches(spark, sf0001)
    assert t.count() == t.select("batch_id", "order_id").distinct().count()
    clean = jobs._clean_accepted(spark, sf0001, ("order_id",))
    want = clean.select("batch_id", "order_id").distinct().count()
    assert t.count() == want


def test_reconciliation_adds_up(spark, sf0001):
    for r in jobs.batch_reconciliation(spark, sf0001).collect():
        if r["accepted"]:
            assert r["clean_lines"] + r["dirty_lines"] == r["lines"]
            assert r["loaded_rows"] in (0, r["clean_lines"] - r["duplicates_removed"])
        else:
            assert r["loaded_rows"] == 0 and r["clean_lines"] == 0


def test_stream_ingest_equals_batch_load(spark, sf0001):
    batch = jobs.load_batches(spark, sf0001).drop("loaded_at")
    stream = jobs.stream_ingest(spark, sf0001).drop("loaded_at")
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_full_run_reports_over_the_loaded_table(spark, sf0001):
    full = [tuple(r) for r in jobs.full_run(spark, sf0001).collect()]
    again = [tuple(r) for r in reports.top_restaurants(jobs.load_batches(spark, sf0001)).collect()]
    assert full == again
