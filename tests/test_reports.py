"""Report rules on small tables: ties, nulls, thresholds and partition independence."""

from __future__ import annotations

import datetime as dt

from dabba.plans import reports
from tests.builders import table, table_row


def test_peak_hours_ties_go_to_earlier_hour(spark):
    rows = [table_row(f"O{h}", order_hour=h) for h in (9, 3, 7, 1, 5, 11)]
    got = [r["order_hour"] for r in reports.peak_hours(table(spark, rows)).collect()]
    assert sorted(got) == [1, 3, 5, 7, 9]


def test_cancellation_needs_ten_orders(spark):
    rows = [table_row(f"A{i}", restaurant_name="Nine", order_status="cancelled") for i in range(9)]
    rows += [table_row(f"B{i}", restaurant_name="Ten", order_status="cancelled" if i < 3 else "refunded") for i in range(10)]
    got = [tuple(r) for r in reports.cancellation_rate(table(spark, rows)).collect()]
    assert got == [("Ten", 10, 3, 30.0)]


def test_top_restaurants_null_revenue_last_and_null_group_kept(spark):
    rows = [
        table_row("A", restaurant_name="Alpha", price=None),
        table_row("B", restaurant_name=None, price=10.0),
        table_row("C", restaurant_name="Gamma", price=10.0, rating=None),
        table_row(None, restaurant_name="Gamma", price=5.0),
        table_row("D", restaurant_name="Delta", price=99.0, order_status="cancelled"),
    ]
    got = [tuple(r) for r in reports.top_restaurants(table(spark, rows)).collect()]
    assert got == [
        ("Gamma", 1, 15.0, 7.5, 4.0),
        (None, 1, 10.0, 10.0, 4.0),
        ("Alpha", 1, None, None, 4.0),
    ]


def test_weekend_null_flag_is_its_own_weekday_row(spark):
    rows = [table_row("A", is_weekend=1), table_row("B", is_weekend=0), table_row("C", is_weekend=None)]
    got = sorted(tuple(r) for r in reports.weekend_vs_weekday(table(spark, rows)).collect())
    assert [g[0] for g in got] == ["Weekday", "Weekday", "Weekend"]


def test_status_shares_add_up(spark):
    rows = [table_row(f"A{i}", order_status=s) for i, s in enumerate(["completed"] * 2 + ["refunded", None])]
    got = {r["order_status"]: (r["count"], r["percentage"]) for r in reports.status_distribution(table(spark, rows)).collect()}
    assert got == {"completed": (2, 50.0), "refunded": (1, 25.0), None: (1, 25.0)}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [
        table_row(f"O{i}", restaurant_name=f"R{i % 7}", price=round(10 + i * 0.37, 2),
                  order_hour=i % 24, rating=1 + (i % 41) / 10, city=f"C{i % 3}")
        for i in range(400)
    ]
    t = table(spark, rows)
    for name, fn in reports.REPORTS.items():
        a = sorted(map(tuple, fn(t.repartition(1)).collect()), key=repr)
        b = sorted(map(tuple, fn(t.repartition(13)).collect()), key=repr)
        assert a == b, name


def test_daily_report_filters_one_date(spark):
    rows = [table_row("A", order_date=dt.date(2024, 1, 1)), table_row("B", order_date=dt.date(2024, 1, 2), price=7.0)]
    got = [tuple(r) for r in reports.daily_report(table(spark, rows), "2024-01-02").collect()]
    assert got == [("Spice Route", 1, 7.0, 7.0, 4.0)]


def test_suite_over_the_cube_equals_each_report(spark, scratch):
    rows = [
        table_row(f"O{i}", restaurant_name=f"R{i % 6}", price=None if i % 13 == 0 else round(3 + i * 0.71, 2),
                  order_status=("completed", "cancelled", "refunded", None)[i % 4], order_hour=i % 24,
                  is_weekend=(0, 1, None)[i % 3], price_bucket=("budget", "mid", None)[i % 3],
                  rating=None if i % 7 == 0 else 1 + (i % 41) / 10, city=("Pune", "pune", None)[i % 3])
        for i in range(300)
    ]
    t = table(spark, rows)
    _, delivered = reports.report_suite(spark, t, scratch)
    for name, fn in reports.REPORTS.items():
        want = sorted(map(tuple, fn(t).collect()), key=repr)
        got = sorted(map(tuple, delivered[name].collect()), key=repr)
        assert got == want, name


def test_daily_reports_cover_all_seven(spark):
    rows = [table_row("A", order_date=dt.date(2024, 1, 1)), table_row("B", order_date=dt.date(2024, 1, 2))]
    out = reports.daily_reports(table(spark, rows), dt.date(2024, 1, 2))
    assert set(out) == set(reports.REPORT_NAMES)
    assert out["status_distribution"].collect()[0]["count"] == 1
