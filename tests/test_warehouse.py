"""Keyed loading, replays, merges and restarts against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from dabba.plans import reports, warehouse
from dabba.schema import TRANSFORMED_SCHEMA
from dabba.sources.tables import read_load_history
from tests.builders import table, table_row


def transformed_row(batch_id, order_id, price=100.0, status="completed"):
    return (
        batch_id, order_id, "Asha ***", "5d1ce093d11f0937", "Spice Route", "Paneer Tikka",
        price, status, dt.datetime(2024, 1, 5, 19, 0), 4.0, "Pune", 19, dt.date(2024, 1, 5),
        False, "budget",
    )


def stamps(spark, batches):
    return spark.createDataFrame(
        [(b, dt.datetime(2024, 2, 1) + dt.timedelta(days=i)) for i, b in enumerate(batches)],
        "batch_id string, loaded_at timestamp_ntz",
    )


def brute_force_load(stored: set, batches: dict[str, list]):
    """Load batches one at a time in order; refuse a batch repeating a stored id."""
    stored = set(stored)
    decision = {}
    for b in sorted(batches):
        ids = {i for i in batches[b] if i is not None}
        ok = not (ids & stored)
        decision[b] = ok
        if ok:
            stored |= ids
    return decision


def scenario(seed):
    rnd = random.Random(seed)
    n_batches = rnd.randint(3, 9)
    batches = {}
    for k in range(n_batches):
        ids = {f"O{rnd.randint(0, 40)}" for _ in range(rnd.randint(1, 8))}
        batches[f"b{k:02d}"] = sorted(ids) + ([None] if rnd.random() < 0.3 else [])
    stored = {f"O{rnd.randint(0, 60)}" for _ in range(rnd.randint(0, 4))}
    return stored, batches


def test_load_matches_one_batch_at_a_time(spark, scratch):
    for seed in range(6):
        stored, batches = scenario(seed)
        rows = [transformed_row(b, i) for b, ids in batches.items() for i in ids]
        t = spark.createDataFrame(rows, TRANSFORMED_SCHEMA)
        path = f"{scratch}/t{seed}/table"
        warehouse.create_table(spark, path, table(spark, [table_row(i) for i in sorted(stored)]))
        before = warehouse.read_orders_table(spark, path).collect()
        out, deltas, decision = warehouse.load_batches(
            spark, t, path, sorted(batches), stamps(spark, sorted(batches)), f"{scratch}/t{seed}"
        )
        want = brute_force_load(stored, batches)
        assert decision == want, seed
        expected_rows = len(stored) + sum(len(batches[b]) for b in batches if want[b])
        assert out.count() == expected_rows
        kept = {tuple(r) for r in out.collect()}
        assert all(tuple(r) in kept for r in before)
        d = deltas.collect()
        assert d[0]["rows_before"] == len(stored)
        for prev, cur in zip(d, d[1:]):
            assert cur["rows_before"] == prev["rows_after"]


def test_refused_batch_leaves_table_unchanged(spark, scratch):
    path = f"{scratch}/table"
    warehouse.create_table(spark, path, table(spark, [table_row("A")]))
    t = spark.createDataFrame([transformed_row("b1", "A"), transformed_row("b1", "B")], TRANSFORMED_SCHEMA)
    out, _, decision = warehouse.load_batches(spark, t, path, ["b1"], stamps(spark, ["b1"]), scratch)
    assert decision == {"b1": False}
    assert [r["order_id"] for r in out.collect()] == ["A"]


def test_replay_skip_adds_nothing_twice(spark, scratch):
    path = f"{scratch}/table"
    warehouse.create_table(spark, path, table(spark, [table_row("A", price=1.0)]))
    rows = [transformed_row("b1", "A", 2.0), transformed_row("b1", "B", 3.0),
            transformed_row("b2", "B", 4.0), transformed_row("b2", None, 5.0)]
    t = spark.createDataFrame(rows, TRANSFORMED_SCHEMA)
    out, report = warehouse.replay_skip_load(spark, t, path, stamps(spark, ["b1", "b2"]), f"{scratch}/r1")
    got = {(r["order_id"], r["price"]) for r in out.collect()}
    assert got == {("A", 1.0), ("B", 3.0), (None, 5.0)}
    rep = {r["batch_id"]: (r["rows_added"], r["rows_skipped"]) for r in report.collect()}
    assert rep == {"b1": (1, 1), "b2": (1, 1)}
    again, _ = warehouse.replay_skip_load(spark, t, path, stamps(spark, ["b1", "b2"]), f"{scratch}/r2")
    assert again.where(F.col("order_id").isNotNull()).count() == 2


def test_upsert_keeps_latest_version(spark, scratch):
    path = f"{scratch}/table"
    warehouse.create_table(spark, path, table(spark, [table_row("A", order_status="completed"), table_row("C")]))
    rows = [transformed_row("b1", "A", status="refunded"), transformed_row("b1", "B"),
            transformed_row("b2", "B", status="cancelled"), transformed_row("b2", None)]
    t = spark.createDataFrame(rows, TRANSFORMED_SCHEMA)
    out, report = warehouse.upsert_orders(spark, t, path, stamps(spark, ["b1", "b2"]), f"{scratch}/u1")
    got = {(r["order_id"], r["order_status"]) for r in out.collect()}
    assert got == {("A", "refunded"), ("B", "cancelled"), ("C", "completed"), (None, "completed")}
    rep = {r["batch_id"]: (r["rows_inserted"], r["rows_replaced"]) for r in report.collect()}
    assert rep == {"b1": (1, 1), "b2": (1, 1)}
    again, _ = warehouse.upsert_orders(spark, t, path, stamps(spark, ["b1", "b2"]), f"{scratch}/u2")
    assert {(r["order_id"], r["order_status"]) for r in again.collect() if r["order_id"]} == {
        ("A", "refunded"), ("B", "cancelled"), ("C", "completed")}


def test_resume_skips_loaded_batches_and_logs_attempts(spark, scratch):
    path, hist = f"{scratch}/table", f"{scratch}/history"
    warehouse.create_table(spark, path, table(spark, [table_row("A")]))
    spark.createDataFrame(
        [("b1", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "loaded")],
        "batch_id string, started_at timestamp_ntz, finished_at timestamp_ntz, status string",
    ).write.parquet(hist)
    rows = [transformed_row("b1", "X"), transformed_row("b2", "A"), transformed_row("b3", "Y")]
    t = spark.createDataFrame(rows, TRANSFORMED_SCHEMA)
    checks = spark.createDataFrame([("b1", True), ("b2", True), ("b3", True), ("b4", False)], "batch_id string, accepted boolean")
    now = dt.datetime(2024, 5, 1)
    out = warehouse.resume_after_stop(spark, t, path, hist, checks, stamps(spark, ["b1", "b2", "b3", "b4"]), f"{scratch}/w1", now)
    got = {r["batch_id"]: (r["outcome"], r["rows_added"]) for r in out.collect()}
    assert got == {"b1": ("done", 0), "b2": ("refused_key", 0), "b3": ("loaded", 1), "b4": ("refused_header", 0)}
    assert read_load_history(spark, hist).count() == 4
    again = warehouse.resume_after_stop(spark, t, path, hist, checks, stamps(spark, ["b1", "b2", "b3", "b4"]), f"{scratch}/w2", now)
    assert {r["batch_id"]: r["outcome"] for r in again.collect()}["b3"] == "done"
    assert warehouse.read_orders_table(spark, path).count() == 2


def test_layout_round_trip_and_rollup_reproduces_top_restaurants(spark, scratch):
    rows = [
        table_row(f"O{i}", restaurant_name=f"R{i % 4}", price=round(5 + i * 1.13, 2),
                  rating=1 + (i % 9) / 2, order_date=None if i % 11 == 0 else dt.date(2024, 1, 1 + i % 5))
        for i in range(60)
    ]
    t = table(spark, rows)
    counts = warehouse.partitioned_layout(spark, t, f"{scratch}/layout")
    assert sum(r["rows"] for r in counts.collect()) == 60
    back = warehouse.read_orders_table(spark, f"{scratch}/layout")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, t.collect()), key=repr)
    rollup = warehouse.refresh_rollup(spark, t, f"{scratch}/rollup")
    a = [tuple(r) for r in warehouse.top_restaurants_from_rollup(rollup).collect()]
    b = [tuple(r) for r in reports.top_restaurants(t).collect()]
    assert a == b
    changed = t.where(F.col("order_date") == dt.date(2024, 1, 2)).limit(3)
    warehouse.refresh_rollup(spark, changed, f"{scratch}/rollup", dates=changed)
    after = warehouse.read_rollup(spark, f"{scratch}/rollup")
    assert after.where(F.col("order_date") == dt.date(2024, 1, 3)).count() == rollup.where(
        F.col("order_date") == dt.date(2024, 1, 3)).count()


def test_upsert_moves_the_only_order_of_a_date(spark, scratch):
    path = f"{scratch}/table"
    stored = [table_row("A", order_date=dt.date(2023, 1, 1)), table_row("B", order_date=None), table_row("C", order_date=dt.date(2023, 1, 2))]
    warehouse.create_table(spark, path, table(spark, stored))
    new = spark.createDataFrame([transformed_row("b1", "A"), transformed_row("b1", "B")], TRANSFORMED_SCHEMA)
    after, _ = warehouse.upsert_orders(spark, new, path, stamps(spark, ["b1"]), f"{scratch}/w")
    assert sorted(r["order_id"] for r in after.collect()) == ["A", "B", "C"]
