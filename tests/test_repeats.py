"""Only rows whose key repeats are moved, and the results are those of moving all rows."""

from __future__ import annotations

from collections import Counter

import pytest

from dabba.operators import repeats
from dabba.operators.cleaning import transform_lines
from dabba.plans import warehouse
from dabba.streaming import dedup
from tests.builders import feed, headers, line, table, table_row


def _rows(df):
    return Counter(map(str, df.collect()))


@pytest.fixture()
def lines(spark):
    rows = [line("b1", i) for i in range(1, 9)] + [line("b2", i, order_id=f"other{i}", price=9.0) for i in range(1, 5)]
    rows += [line("b1", 20, order_id="ORD0000000003", rating=1.0), line("b2", 21, order_id="ORD0000000003", rating=2.0)]
    return feed(spark, rows + [line(b, n, order_id=None) for b, n in (("b1", 30), ("b1", 31), ("b2", 32))])


def test_only_repeated_keys_are_told_apart(spark, lines):
    keys = lines.select("batch_id", "order_id")
    several, alone = repeats.split_repeats(lines, keys.columns, repeats.repeated_keys(keys))
    assert sorted(r.line_no for r in several.collect()) == [3, 20, 30, 31]
    assert several.count() + alone.count() == lines.count()
    assert repeats.repeated_keys(keys, most=1) is None


def test_transformed_rows_are_the_same(spark, lines):
    repeated = repeats.repeated_keys(lines.select("batch_id", "order_id"))
    assert _rows(transform_lines(lines, repeated=repeated)) == _rows(transform_lines(lines))


@pytest.mark.parametrize("load", [warehouse.replay_skip_load, warehouse.upsert_orders])
def test_loads_are_the_same_however_many_ids_repeat(spark, scratch, lines, load, monkeypatch):
    stored = table(spark, [table_row("ORD0000000005"), table_row("ORD0000000099")])
    stamps = warehouse.default_loaded_at(headers(spark, ["b1", "b2"]))
    found = []
    for name in ("few", "many"):
        if name == "many":
            monkeypatch.setattr(warehouse, "repeated_keys", lambda keys: None)
        warehouse.create_table(spark, f"{scratch}/{name}", stored)
        loaded, report = load(spark, transform_lines(lines), f"{scratch}/{name}", stamps, f"{scratch}/work-{name}")
        found.append((_rows(loaded), _rows(report)))
    assert found[0] == found[1]


def test_lines_of_new_orders_are_not_shuffled(spark, lines):
    repeated = repeats.repeated_keys(lines.select("order_id"))
    _, alone = repeats.split_repeats(lines, ["order_id"], repeated)
    assert "Exchange hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()


def test_redelivery_filter_is_the_same(spark, lines):
    assert _rows(dedup.kept_lines(lines)) == _rows(dedup._settled(lines, dedup.DEFAULT_WINDOW_SECONDS))


def test_lines_that_repeat_are_not_joined_back_to_the_feed(spark, lines):
    narrow = dedup._settled(lines.select(*dedup.KEPT_COLUMNS), dedup.DEFAULT_WINDOW_SECONDS)
    assert "Join" not in narrow._jdf.queryExecution().executedPlan().toString()
    assert _rows(narrow) == _rows(dedup.kept_lines(lines).select(*dedup.KEPT_COLUMNS))


def test_only_the_earliest_row_of_a_new_order_is_moved(spark, lines):
    stored = spark.createDataFrame([("other1",)], "order_id string")
    found = warehouse.may_be_new(transform_lines(lines).where("order_id is not null"), stored).collect()
    ids = [r.order_id for r in found]
    assert len(ids) == len(set(ids)) == 11 and "other1" not in ids
    assert next(r.batch_id for r in found if r.order_id == "ORD0000000003") == "b1"
