"""Header checks, routing rules, dedup and the batch median on lines built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from dabba.operators import cleaning, quality
from dabba.schema import ORDER_COLUMNS
from dabba.sources import feed as feed_src
from tests.builders import feed, headers, line


def test_schema_check_names_missing_in_contract_order(spark):
    cols = {
        "ok": list(reversed(ORDER_COLUMNS)) + ["coupon_code", "coupon_code"],
        "bad": [c for c in ORDER_COLUMNS if c not in ("phone", "rating")],
    }
    out = {r["batch_id"]: r for r in quality.schema_check(headers(spark, ["ok", "bad"], cols)).collect()}
    assert out["ok"]["accepted"] and out["ok"]["missing_columns"] == []
    assert out["ok"]["extra_columns"] == ["coupon_code"]
    assert not out["bad"]["accepted"] and out["bad"]["missing_columns"] == ["phone", "rating"]


def test_rules_are_two_valued(spark):
    rows = [
        line(line_no=1, price=-0.01),
        line(line_no=2, price=0.0),
        line(line_no=3, price=None),
        line(line_no=4, order_status=None),
        line(line_no=5, order_status="Completed"),
        line(line_no=6, order_status=" completed "),
        line(line_no=7, rating=1.0),
        line(line_no=8, rating=5.0),
        line(line_no=9, rating=0.9),
        line(line_no=10, rating=5.1),
        line(line_no=11, rating=None),
        line(line_no=12, rating=float("nan")),
        line(line_no=13, customer_name=None),
        line(line_no=14, phone="NA"),
        line(line_no=15, address=None),
        line(line_no=16, customer_name="   "),
    ]
    lines = feed_src.normalise_missing(feed(spark, rows))
    dirty = {r["line_no"]: r["dirty"] for r in quality.route_records(lines).collect()}
    assert [n for n in sorted(dirty) if dirty[n]] == [1, 4, 5, 6, 9, 10, 13, 14, 15]
    assert all(v is not None for v in dirty.values())
    clean, bad = quality.split_clean_dirty(lines)
    assert clean.count() + bad.count() == len(rows)


def test_reasons_list_every_broken_rule(spark):
    rows = [line(line_no=1, price=-5.0, phone=None, rating=99.0), line(line_no=2)]
    got = quality.quarantine_reasons(feed(spark, rows)).collect()
    assert len(got) == 1
    assert got[0]["reasons"] == ["negative_price", "rating_out_of_range", "missing_phone"]
    summary = {(r["reason"], r["lines"]) for r in quality.quarantine_summary(
        quality.quarantine_reasons(feed(spark, rows))).collect()}
    assert summary == {("negative_price", 1), ("rating_out_of_range", 1), ("missing_phone", 1)}


def test_absent_header_columns_are_null_and_batch_refused(spark):
    cols = {"b1": list(ORDER_COLUMNS), "b2": [c for c in ORDER_COLUMNS if c != "phone"]}
    rows = [line("b1", 1), line("b2", 1), line("b2", 1)]
    scanned = feed_src.scan_feed(feed(spark, rows), headers(spark, ["b1", "b2"], cols)).collect()
    assert len(scanned) == 2
    assert {r["batch_id"]: r["phone"] for r in scanned} == {"b1": "9000000001", "b2": None}
    acc = feed_src.accepted_lines(feed(spark, rows), headers(spark, ["b1", "b2"], cols)).collect()
    assert [r["batch_id"] for r in acc] == ["b1"]


def test_dedup_keeps_first_clean_line_per_id_and_batch(spark):
    rows = [
        line("b1", 1, order_id="A", price=-1.0),  # dirty first copy
        line("b1", 2, order_id="A", rating=2.0),
        line("b1", 3, order_id="A", rating=3.0),
        line("b1", 4, order_id="A "),  # trailing space: another id
        line("b1", 5, order_id=None),
        line("b1", 6, order_id=None),
        line("b2", 1, order_id="A"),
    ]
    clean, _ = quality.split_clean_dirty(feed(spark, rows))
    kept = {(r["batch_id"], r["order_id"]): r["line_no"] for r in cleaning.dedup_orders(clean).collect()}
    assert kept == {("b1", "A"): 2, ("b1", "A "): 4, ("b1", None): 5, ("b2", "A"): 1}
    removed = {r["batch_id"]: r["removed_in_batch"] for r in cleaning.dedup_orders(clean).collect()}
    assert removed == {"b1": 2, "b2": 0}


def test_batch_median_is_exact_interpolated_and_per_batch(spark):
    rows = [line("b1", i, order_id=f"X{i}", rating=r) for i, r in enumerate([1.0, 2.0, 4.0, 5.0, None])]
    rows += [line("b2", i, order_id=f"Y{i}", rating=None) for i in range(2)]
    rows += [line("b3", 1, order_id="Z", rating=4.5)]
    out = cleaning.impute_rating(feed(spark, rows)).collect()
    by = {(r["batch_id"], r["order_id"]): (r["rating"], r["batch_median"]) for r in out}
    assert by[("b1", "X4")] == (3.0, 3.0)
    assert by[("b1", "X0")] == (1.0, 3.0)
    assert by[("b2", "Y0")] == (None, None)
    assert by[("b3", "Z")] == (4.5, 4.5)


def test_transform_lines_shape_and_uniqueness(spark):
    rows = [line("b1", i, order_id=f"X{i % 3}", restaurant_name=" WOK8 ") for i in range(1, 8)]
    rows.append(line("b1", 9, order_id=None, order_timestamp=None, restaurant_name="wok8"))
    out = cleaning.transform_lines(feed(spark, rows))
    got = out.collect()
    assert len(got) == 4
    assert out.select("batch_id", "order_id").distinct().count() == 4
    r = [x for x in got if x["order_id"] is None][0]
    assert r["order_hour"] is None and r["is_weekend"] is False
    assert {x["restaurant_name"] for x in got} == {"Wok8"}
    assert {x["city"] for x in got} == {"Pune"}
    assert "address" not in out.columns


def test_filling_ratings_moves_no_rows_of_a_large_feed(spark):
    lines = feed(spark, [line("b1", 1, rating=2.0), line("b1", 2, rating=None)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were too large to be sent
    try:
        filled = cleaning.impute_rating(lines)
        plan = filled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r["rating"] for r in filled.collect()] == [2.0, 2.0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
