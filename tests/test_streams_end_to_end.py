"""Stream jobs over the stored feed against the brute-force redelivery rule and DuckDB."""

from __future__ import annotations

import datetime as dt

from dabba import jobs
from dabba.operators.cleaning_sql import name_sql
from dabba.operators.quality_sql import DIRTY_SQL
from dabba.sources.feed_sql import FEED_CTES_SQL
from tests.compare import duck, normalise


def kept_lines(rows, window=dt.timedelta(hours=24)):
    """rows: (batch_id, line_no, order_id, received_at), copies included."""
    seen, kept, last = set(), [], {}
    for b, n, oid, at in sorted(set(rows), key=lambda r: (r[3], r[0], r[1])):
        if (b, n) in seen:
            continue
        seen.add((b, n))
        if oid is None or oid not in last or at - last[oid] > window:
            kept.append((b, n))
            if oid is not None:
                last[oid] = at
    return kept


def test_stream_dedup_and_revenue_on_the_feed(spark, sf0001):
    _, rows = duck(sf0001, "SELECT batch_id, line_no, order_id, received_at FROM order_feed")
    want = sorted(kept_lines(rows))
    got = sorted((r["batch_id"], r["line_no"]) for r in jobs.stream_dedup(spark, sf0001).collect())
    assert got == want

    keys = ", ".join(f"('{b}', {n})" for b, n in want)
    sql = f"""WITH {FEED_CTES_SQL},
    k AS (SELECT * FROM norm WHERE (batch_id, line_no) IN ({keys}))
    SELECT date_trunc('hour', strptime(order_timestamp, '%Y-%m-%d %H:%M:%S')) AS window_start,
           {name_sql('restaurant_name')} AS restaurant_name, count(*) AS orders,
           sum(CAST(round(price * 100) AS BIGINT)) / 100.0 AS revenue
    FROM k WHERE NOT {DIRTY_SQL} AND order_status = 'completed' AND order_timestamp IS NOT NULL
    GROUP BY 1, 2"""
    _, expected = duck(sf0001, sql)
    got_rev = [tuple(r) for r in jobs.stream_restaurant_revenue(spark, sf0001).collect()]
    assert normalise(got_rev) == normalise(expected)
