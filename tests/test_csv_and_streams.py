"""CSV batch reading, and the streaming jobs against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dabba.plans import flow, warehouse
from dabba.schema import FEED_SCHEMA
from dabba.sources.tables import read_orders_table
from dabba.streaming import dedup, monitor
from dabba.streaming.ingest import StreamIngest, start_stream_ingest
from dabba.streaming.source import feed_stream
from tests.builders import BASE_TIME, feed, headers, line, table, table_row


def write_stream_files(spark, rows, folder, per_file):
    """Lines in arrival order, split into files the stream picks up one at a time."""
    rows = sorted(rows, key=lambda r: (r[-1], r[0], r[1]))
    for i in range(0, len(rows), per_file):
        feed(spark, rows[i:i + per_file]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:05d}")


def brute_force_dedup(rows, window):
    seen, kept, last = set(), [], {}
    for r in sorted(rows, key=lambda r: (r[-1], r[0], r[1])):
        if (r[0], r[1]) in seen:
            continue
        seen.add((r[0], r[1]))
        oid, at = r[2], r[-1]
        if oid is None or oid not in last or at - last[oid] > window:
            kept.append((r[0], r[1]))
            if oid is not None:
                last[oid] = at
    return sorted(kept)


def redelivered_rows():
    rows, n = [], 0
    for k in range(12):
        for j, gap_h in enumerate([0, 3, 30, 40, 80]):
            n += 1
            at = BASE_TIME + dt.timedelta(hours=k * 7 + gap_h * (1 + k % 3))
            rows.append(line(f"b{(k * 7 + gap_h) // 48}", n, order_id=None if (k, j) == (3, 1) else f"O{k}", received_at=at))
    rows.append(rows[5])  # a copy of a line
    return rows


def run_stream(spark, scratch, sink):
    lines = feed_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", f"{scratch}/ck")
    writer.trigger(availableNow=True).start().awaitTermination()


def test_stream_dedup_matches_brute_force_in_any_order(spark, scratch):
    rows = redelivered_rows()
    for name, arriving in (("ahead", rows), ("back", rows[::-1])):
        write_stream_files(spark, arriving, f"{scratch}/{name}/in", per_file=7)
        run_stream(spark, f"{scratch}/{name}", dedup.line_store(f"{scratch}/{name}/lines"))
        kept = dedup.kept_lines(dedup.stored_lines(spark, f"{scratch}/{name}/lines"))
        got = sorted((r["batch_id"], r["line_no"]) for r in kept.collect())
        assert got == brute_force_dedup(rows, dt.timedelta(hours=24))


def test_dedup_spreads_an_id_with_many_lines(spark):
    """One made-up placeholder id holds most lines; no row of the plan may hold them all."""
    many = [line(f"b{n % 5}", n, order_id="NONE", received_at=BASE_TIME + dt.timedelta(minutes=37 * (n // 2))) for n in range(400)]
    rows = many + [line("c", n, order_id=f"O{n % 9}", received_at=BASE_TIME + dt.timedelta(hours=7 * n)) for n in range(40)]
    kept = dedup.kept_lines(feed(spark, rows))
    got = sorted((r["batch_id"], r["line_no"]) for r in kept.collect())
    assert got == brute_force_dedup(rows, dt.timedelta(hours=24))


def test_live_filter_equals_the_rule_over_all_lines_and_forgets_old_ids(spark, scratch):
    rows = redelivered_rows()
    write_stream_files(spark, rows, f"{scratch}/in", per_file=20)
    run_stream(spark, scratch, dedup.live_filter(scratch))
    kept = dedup.stored_lines(spark, f"{scratch}/kept")
    assert sorted((r["batch_id"], r["line_no"]) for r in kept.collect()) == brute_force_dedup(rows, dt.timedelta(hours=24))

    newest = max(os.listdir(f"{scratch}/recent"), key=lambda name: int(name.split("=")[1]))
    remembered = {r["received_at"] for r in spark.read.parquet(f"{scratch}/recent/{newest}").collect()}
    last = max(r["received_at"] for r in kept.collect())
    assert remembered == {r["received_at"] for r in kept.collect() if r["received_at"] >= last - dt.timedelta(hours=24)}


def test_live_filter_replays_an_epoch_and_takes_empty_ones(spark, scratch):
    write = dedup.live_filter(scratch)
    first = feed(spark, [line("b1", 1, order_id="O1"), line("b1", 2, order_id=None)])
    again = feed(spark, [line("b2", 1, order_id="O1", received_at=BASE_TIME + dt.timedelta(hours=24)), line("b1", 2, order_id=None)])
    for epoch, lines in enumerate([first.limit(0), first, again, again]):
        write(lines, min(epoch, 2))
    assert sorted((r["batch_id"], r["line_no"]) for r in dedup.stored_lines(spark, f"{scratch}/kept").collect()) == [("b1", 1), ("b1", 2)]


def test_stream_dirty_rate_counts_every_line(spark, scratch):
    rows = [line("b1", i, received_at=BASE_TIME + dt.timedelta(minutes=13 * i),
                 price=-1.0 if i % 3 == 0 else 10.0) for i in range(1, 30)]
    rows.append(rows[0])
    write_stream_files(spark, rows[::-1], f"{scratch}/in", per_file=5)
    run_stream(spark, scratch, monitor.dirty_rate_sink(f"{scratch}/flags"))
    got = {r["window_start"]: (r["lines"], r["dirty_lines"]) for r in monitor.window_rates(spark, f"{scratch}/flags").collect()}
    want = {}
    for r in rows[:-1]:
        h = r[-1].replace(minute=0, second=0, microsecond=0)
        n, d = want.get(h, (0, 0))
        want[h] = (n + 1, d + (1 if r[8] < 0 else 0))
    assert got == want


def test_stream_ingest_restart_equals_batch_load(spark, scratch):
    batches = ["b1", "b2", "b3"]
    rows = []
    for bi, b in enumerate(batches):
        for i in range(1, 6):
            oid = f"O{bi}{i}" if not (bi == 2 and i == 1) else "O01"  # b3 repeats an id of b1
            rows.append(line(b, i, order_id=oid, received_at=BASE_TIME + dt.timedelta(hours=bi, minutes=i)))
    rows.append(rows[3])
    hdr = headers(spark, batches, received={b: BASE_TIME + dt.timedelta(hours=i, minutes=30) for i, b in enumerate(batches)})
    initial = table(spark, [table_row("OLD")])

    batch_work = f"{scratch}/batch"
    staged = flow.ingest_and_transform(spark, feed(spark, rows), hdr, batch_work)
    expected, _, _ = flow.load_staged(spark, staged, initial, hdr)
    want = sorted(tuple(r)[:-1] for r in expected.collect())

    write_stream_files(spark, rows, f"{scratch}/in", per_file=4)
    work, table_path = f"{scratch}/stream", f"{scratch}/stream/table"
    warehouse.create_table(spark, table_path, initial)
    ingest = StreamIngest(spark, hdr, table_path, work)
    first = feed_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)
    q = start_stream_ingest(ingest, first, f"{work}/ck", available_now=False)
    q.stop()  # stopped at once: the runs below must resume from the checkpoint
    for _ in range(2):
        lines = feed_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)
        start_stream_ingest(ingest, lines, f"{work}/ck").awaitTermination()
    ingest.flush()
    ingest.flush()
    got = sorted(tuple(r)[:-1] for r in read_orders_table(spark, table_path).collect())
    assert got == want
