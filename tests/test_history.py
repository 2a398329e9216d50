"""Reports over time against brute force, on orders made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from dabba.plans import history, reports
from dabba.schema import TABLE_SCHEMA

DAY = dt.date(2024, 1, 30)


def _orders(spark):
    rng = random.Random(9)
    rows = []
    for i in range(900):
        date = rng.choice([None] + [DAY + dt.timedelta(days=d) for d in (0, 1, 2, 5, 40, 41, 130)])
        values = dict.fromkeys(TABLE_SCHEMA.fieldNames())
        values |= {
            "order_id": f"ORD{i}", "customer_name": "A ***", "phone": rng.choice(["p1", "p2", "p3", "p4", None]),
            "restaurant_name": rng.choice(["Abc", "B", None]), "price": rng.choice([None, 10.0, 20.55, 300.0]),
            "order_status": rng.choice(["completed", "completed", "cancelled", "refunded"]), "order_date": date,
            "order_hour": rng.choice([9, 12, 13, 14, 15, 20]), "is_weekend": i % 2, "price_bucket": rng.choice(["mid", None]),
            "rating": rng.choice([None, 4.0, 3.5, float("nan")]), "city": rng.choice(["Pune", "pune", None]),
        }
        rows.append(values)
    return rows, spark.createDataFrame([tuple(r.values()) for r in rows], TABLE_SCHEMA)


def test_scorecard_compares_with_the_calendar_month_before(spark):
    rows, table = _orders(spark)
    revenue = defaultdict(int)
    for r in rows:
        if r["order_date"]:
            key = r["restaurant_name"], r["order_date"].replace(day=1)
            revenue[key] += round((r["price"] or 0) * 100) if r["order_status"] == "completed" else 0
    ranks = {key: 1 + sum(m == key[1] and v > value for (_, m), v in revenue.items()) for key, value in revenue.items()}
    got = history.restaurant_scorecard(table).collect()
    assert {(r.restaurant_name, r.month): (r.revenue, r.revenue_rank) for r in got} == {k: (v / 100, ranks[k]) for k, v in revenue.items()}
    for r in got:
        before = r.restaurant_name, (r.month - dt.timedelta(days=1)).replace(day=1)
        assert r.rank_change == (ranks[before] - r.revenue_rank if before in ranks else None)
        assert (r.revenue_change_pct is None) == (not revenue.get(before))
    assert any(r.rank_change is None for r in got) and any(r.revenue_change_pct for r in got)


def test_cohorts_add_up(spark):
    rows, table = _orders(spark)
    got = history.customer_retention(table).collect()
    counted = [r for r in rows if r["order_status"] == "completed" and r["order_date"] and r["phone"]]
    assert sum(r.orders for r in got) == len(counted)
    assert abs(sum(r.revenue for r in got) - sum(r["price"] or 0 for r in counted)) < 0.01
    assert all(r.active_customers == r.cohort_customers for r in got if r.months_after == 0)
    assert sum(r.cohort_customers for r in got if r.months_after == 0) == len({r["phone"] for r in counted})


def test_daily_suite_equals_each_dates_reports(spark):
    _, table = _orders(spark)
    table = table.na.fill({"rating": 3.0})
    suite = history.daily_report_suite(reports.report_cube(table, "order_date").cache()).collect()
    for date in (DAY, DAY + dt.timedelta(days=40)):
        for name, report in reports.daily_reports(table, date).items():
            expected = sorted(tuple(map(str, [r[0], *[v for v in r[1:]]])) for r in report.collect())
            values = [c for c in report.columns[1:]]
            renamed = {"count": "total_orders", "cancellation_rate_pct": "percentage"}
            found = [r for r in suite if (r.order_date, r.report) == (date, name)]
            assert sorted(tuple(map(str, [r.group_value, *[r[renamed.get(c, c)] for c in values]])) for r in found) == expected
    assert all(r.order_date for r in suite)


def test_restatement_equals_a_replay_of_the_feed(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 30, 20)
    lines = []
    for i in range(400):
        received = start + dt.timedelta(hours=rng.randrange(60))
        placed = rng.choice([DAY, DAY + dt.timedelta(days=1)])
        lines.append((f"b{i % 7}", i, rng.choice([None, *"abcdefghijklmnop"]), rng.choice(["completed", "refunded"]), rng.choice([None, 5.25]), received, placed))
    schema = "batch_id string, line_no long, order_id string, order_status string, price double, received_at timestamp_ntz, order_date date"
    got = {r.order_date: tuple(r)[1:] for r in history.report_restatement(spark.createDataFrame(lines, schema)).collect()}

    def known(until):
        states = {}
        for line in sorted(lines, key=lambda r: (r[5], r[0], r[1])):
            if until is None or line[5] <= until:
                states[line[2] or line[1]] = line
        return states.values()

    for date in (DAY, DAY + dt.timedelta(days=1)):
        totals = []
        for until in (dt.datetime.combine(date, dt.time(23)), None):
            done = [r for r in known(until) if r[3] == "completed" and r[6] == date]
            totals += [len(done), sum(r[4] or 0 for r in done)]
        assert got[date] == (*totals, totals[3] - totals[1])
