"""Ingest edge batches: empty batch, the alert threshold, refused headers, no batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dabba import jobs
from dabba.plans import zones
from dabba.plans.ingest import run_ingest
from dabba.schema import ORDER_COLUMNS
from dabba.sources.feed import accepted_lines, latest_batch_scan, lie_by_batch
from tests.builders import feed, headers, line


def test_alert_threshold_header_only_and_refused(spark, scratch):
    rows = [line("b30", i, price=-1.0 if i <= 3 else 5.0) for i in range(1, 11)]
    rows += [line("b40", i, price=-1.0 if i <= 4 else 5.0) for i in range(1, 11)]
    rows += [line("bad", 1)]
    cols = {"b30": ORDER_COLUMNS, "b40": ORDER_COLUMNS, "empty": ORDER_COLUMNS,
            "bad": [c for c in ORDER_COLUMNS if c != "address"]}
    hdr = headers(spark, ["b30", "b40", "empty", "bad"], cols)
    root = os.path.join(scratch, "zones")
    rep = {r["batch_id"]: r for r in run_ingest(spark, feed(spark, rows), hdr, root).collect()}
    assert (rep["b30"]["dirty_pct"], rep["b30"]["alert"]) == (30.0, False)
    assert (rep["b40"]["dirty_pct"], rep["b40"]["alert"]) == (40.0, True)
    assert (rep["empty"]["total_rows"], rep["empty"]["dirty_pct"], rep["empty"]["alert"]) == (0, None, False)
    assert rep["bad"]["missing_columns"] == ["address"] and rep["bad"]["total_rows"] == 1
    landed = zones.read_zone(spark, root, zones.LANDING)
    assert landed.where(F.col("batch_id") == "bad").count() == 0
    assert landed.where(F.col("batch_id") == "b40").count() == 6
    assert os.path.isdir(os.path.join(root, "zone=quarantine", "batch_id=empty"))
    dirty = zones.read_zone(spark, root, zones.QUARANTINE)
    assert dirty.where(F.col("batch_id") == "b40").count() == 4


def test_latest_batch_needs_a_batch(spark):
    with pytest.raises(ValueError):
        latest_batch_scan(feed(spark, [line("b1", 1)]), headers(spark, []))
    got = latest_batch_scan(feed(spark, [line("b1", 1), line("b2", 1)]), headers(spark, ["b1", "b2", "b3"]))
    assert got.count() == 0


def test_no_raw_phone_or_address_reaches_the_table(spark, sf0001):
    t = jobs.load_batches(spark, sf0001)
    assert "address" not in t.columns
    raw = jobs._feed(spark, sf0001).select("phone").where(F.col("phone").isNotNull()).distinct()
    assert t.join(raw, "phone", "left_semi").count() == 0
    assert t.where(F.length("phone") != 16).count() == 0


def _jobs_of_ingest(spark, root, batches):
    names = [f"b{i}" for i in range(batches)]
    lines = feed(spark, [line(b, 1) for b in names]).coalesce(1)
    spark.sparkContext.setJobGroup(root, "ingest")
    run_ingest(spark, lines, headers(spark, names), root)
    spark.sparkContext.setJobGroup("tests", "others")
    assert zones.read_zone(spark, root, zones.QUARANTINE).count() == 0
    assert len([d for d in os.listdir(f"{root}/zone=quarantine") if d.startswith("batch_id=")]) == batches
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))


def test_batches_without_dirty_lines_need_no_job_each(spark, scratch):
    assert _jobs_of_ingest(spark, f"{scratch}/many", 13) < _jobs_of_ingest(spark, f"{scratch}/few", 1) + 6
    again = run_ingest(spark, feed(spark, [line("b0", 1)]), headers(spark, ["b0"]), f"{scratch}/many")
    assert again.where("batch_id = 'b0'").first()["dirty_rows"] == 0


@pytest.mark.parametrize("tasks", [1, 12])
def test_lines_count_once_however_the_feed_is_stored(spark, scratch, tasks):
    rows = [line(f"b{i % 3}", i) for i in range(60)]
    stored = feed(spark, rows + rows[:20]).repartition(tasks, "line_no")
    assert lie_by_batch(stored) == (tasks == 1)
    kept = accepted_lines(stored, headers(spark, ["b0", "b1", "b2"]), by_range=True)
    assert sorted((r["batch_id"], r["line_no"]) for r in kept.collect()) == sorted((r[0], r[1]) for r in rows)
