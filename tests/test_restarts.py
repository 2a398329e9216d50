"""Loads that stop at any point, and quarantined orders brought back, on the stored tables."""

from __future__ import annotations

from collections import Counter

import pytest

from dabba.plans import flow, replay, warehouse
from dabba.sources import tables


@pytest.fixture(scope="module")
def staged(spark, sf0001, tmp_path_factory):
    feed = tables.read_feed(spark, tables.table_path(sf0001, tables.FEED))
    headers = tables.read_headers(spark, tables.table_path(sf0001, tables.HEADERS))
    return flow.ingest_and_transform(spark, feed, headers, str(tmp_path_factory.mktemp("staged"))), headers


def _orders(spark, sf0001):
    return tables.read_orders_table(spark, tables.table_path(sf0001, tables.ORDERS))


@pytest.mark.parametrize("stopped", ["before the append", "after the append"])
def test_a_stopped_load_goes_on_where_it_was(spark, sf0001, scratch, staged, monkeypatch, stopped):
    run, headers = staged
    # Batches received within one second share their load stamp.
    stamps = warehouse.default_loaded_at(headers).selectExpr("batch_id", "timestamp_ntz'2025-01-01 00:00:00' AS loaded_at")
    warehouse.create_table(spark, f"{scratch}/whole", _orders(spark, sf0001))
    warehouse.create_table(spark, f"{scratch}/table", _orders(spark, sf0001))
    load = (run.header_batches, stamps)
    whole, deltas, decision = warehouse.load_batches(spark, run.transformed, f"{scratch}/whole", *load, f"{scratch}/a")

    write = warehouse.write_partitioned

    def stop(rows, path, mode):
        if stopped == "after the append":
            write(rows, path, mode)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "write_partitioned", stop)
        warehouse.load_batches(spark, run.transformed, f"{scratch}/table", *load, f"{scratch}/b")
    table, again, same = warehouse.load_batches(spark, run.transformed, f"{scratch}/table", *load, f"{scratch}/b")
    assert same == decision and sorted(again.collect()) == sorted(deltas.collect())
    assert Counter(map(str, table.collect())) == Counter(map(str, whole.collect()))


def test_a_second_replay_recovers_no_order_with_an_id(spark, sf0001, scratch, staged):
    run, headers = staged
    stamps = warehouse.default_loaded_at(headers)
    warehouse.create_table(spark, f"{scratch}/table", _orders(spark, sf0001))
    warehouse.replay_skip_load(spark, run.transformed, f"{scratch}/table", stamps, f"{scratch}/load")
    before = tables.read_orders_table(spark, f"{scratch}/table").count()
    first = replay.replay_quarantine(spark, run.zones, f"{scratch}/table", stamps, f"{scratch}/one").collect()
    back = sum(r.outcome == replay.RECOVERED for r in first)
    assert back > 0
    assert tables.read_orders_table(spark, f"{scratch}/table").count() == before + back
    second = replay.replay_quarantine(spark, run.zones, f"{scratch}/table", stamps, f"{scratch}/two").collect()
    assert len(second) == len(first)
    assert not [r for r in second if r.outcome == replay.RECOVERED and r.order_id is not None]
