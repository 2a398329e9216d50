"""Keyed load on the stored tables against DuckDB rows and a brute-force batch-order loader."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from dabba import jobs
from dabba.operators.cleaning_sql import TRANSFORMED_CTE_SQL
from dabba.plans.warehouse_sql import TABLE_COLS
from tests.compare import duck, normalise
from tests.conftest import data_root


def brute_force(stored_ids, batch_ids_of):
    stored, accepted = set(stored_ids), {}
    for b in sorted(batch_ids_of):
        ids = {i for i in batch_ids_of[b] if i is not None}
        accepted[b] = not (ids & stored)
        if accepted[b]:
            stored |= ids
    return accepted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_batches_matches_brute_force(spark, scale):
    sf001 = os.path.join(data_root(), scale)
    if not os.path.isdir(sf001):
        pytest.skip(f"no {scale} tables")
    _, stamped = duck(sf001, f"WITH {TRANSFORMED_CTE_SQL} SELECT batch_id, {TABLE_COLS} FROM stamped")
    _, stored = duck(sf001, f"SELECT {TABLE_COLS} FROM warehouse_orders")
    _, headers = duck(sf001, "SELECT batch_id FROM feed_headers")
    by_batch = defaultdict(list)
    for r in stamped:
        by_batch[r[0]].append(r)
    accepted = brute_force([r[0] for r in stored], {b: [r[1] for r in rows] for b, rows in by_batch.items()})
    want = list(stored) + [r[1:] for b, rows in by_batch.items() if accepted[b] for r in rows]

    got = [tuple(r) for r in jobs.load_batches(spark, sf001).collect()]
    assert normalise(got) == normalise(want)

    deltas = {r["batch_id"]: r["new_rows"] for r in jobs.load_delta(spark, sf001).collect()}
    assert set(deltas) == {h[0] for h in headers}
    for b, n in deltas.items():
        assert n == (len(by_batch[b]) if accepted.get(b) else 0)


def test_resume_and_reconciliation_match_brute_force(spark, sf001):
    _, stamped = duck(sf001, f"WITH {TRANSFORMED_CTE_SQL} SELECT batch_id, order_id FROM stamped")
    _, stored = duck(sf001, "SELECT order_id FROM warehouse_orders")
    _, hdr = duck(sf001, f"WITH {TRANSFORMED_CTE_SQL} SELECT batch_id, len(missing_columns) = 0 FROM hdr")
    _, done = duck(sf001, "SELECT DISTINCT batch_id FROM load_history WHERE status = 'loaded'")
    done = {d[0] for d in done}
    by_batch = defaultdict(list)
    for b, oid in stamped:
        by_batch[b].append(oid)
    todo = {b: ids for b, ids in by_batch.items() if b not in done}
    accepted = brute_force([r[0] for r in stored], todo)
    want = {}
    for b, ok in hdr:
        if b in done:
            want[b] = ("done", 0)
        elif not ok:
            want[b] = ("refused_header", 0)
        elif accepted.get(b, True):
            want[b] = ("loaded", len(todo.get(b, [])))
        else:
            want[b] = ("refused_key", 0)
    got = {r["batch_id"]: (r["outcome"], r["rows_added"]) for r in jobs.resume_after_stop(spark, sf001).collect()}
    assert got == want
    rec = {r["batch_id"]: r["loaded_rows"] for r in jobs.batch_reconciliation(spark, sf001).collect()}
    loaded_all = brute_force([r[0] for r in stored], by_batch)
    assert rec == {b: (len(by_batch[b]) if loaded_all.get(b) else 0) for b, _ in hdr}
