"""Forecasts, recommendations, partner extracts, and one identity per customer."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dabba import jobs
from dabba.functions.privacy import phone_token
from dabba.operators.demand import forecast_orders
from dabba.operators.recommend import recommend_restaurants
from dabba.plans import extract, reports, zones
from tests import builders as b


def _counts(rows):
    return Counter((r["restaurant_name"], r["order_date"]) for r in rows)


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    rows = jobs._orders(spark, sf001).where("restaurant_name is not null and order_date is not null").collect()
    as_of = max(r["order_date"] for r in rows) - dt.timedelta(days=28)
    actual = _counts(rows)
    forecast = jobs.demand_forecast(spark, sf001).collect()
    restaurants = {r["restaurant_name"] for r in rows if r["order_date"] <= as_of}
    assert len(forecast) == 28 * len(restaurants)
    assert len({(r["restaurant_name"], r["order_date"]) for r in forecast}) == len(forecast)
    error = repeated = 0.0
    for r in forecast:
        name, day = r["restaurant_name"], r["order_date"]
        last = as_of - dt.timedelta(days=(as_of - day).days % 7)
        assert r["expected_orders"] >= 0 and last.weekday() == day.weekday()
        error += (r["expected_orders"] - actual[name, day]) ** 2
        repeated += (actual[name, last] - actual[name, day]) ** 2
    assert error <= 0.75 * repeated


def test_forecast_ignores_later_orders(spark):
    day = dt.date(2023, 11, 1)
    early = [b.table_row(f"E{i}", order_date=day - dt.timedelta(days=i % 9)) for i in range(30)]
    late = [b.table_row(f"L{i}", order_date=day + dt.timedelta(days=1), restaurant_name=n) for i, n in enumerate("AB")]
    alone = forecast_orders(b.table(spark, early), day)
    assert sorted(alone.collect()) == sorted(forecast_orders(b.table(spark, early + late), day).collect())
    assert forecast_orders(b.table(spark, [])).count() == 0


def test_recommendations_equal_brute_force(spark):
    draw = random.Random(5)
    visits = [(f"c{draw.randrange(40)}", f"R{int(draw.random() ** 2 * 12)}") for _ in range(160)]
    rows = [b.table_row(f"O{i}", phone=p, restaurant_name=r) for i, (p, r) in enumerate(visits)]
    rows += [b.table_row("X1", phone="c1", restaurant_name=None), b.table_row("X2", phone="c1", restaurant_name="Z", order_status="refunded")]
    guests = defaultdict(set)
    for p, r in visits:
        guests[r].add(p)
    want = set()
    for p in {p for p, _ in visits}:
        own = {r for r in guests if p in guests[r]}
        scores = {
            s: round(sum(len(guests[r] & guests[s]) / (len(guests[r]) * len(guests[s])) ** 0.5 for r in own), 6)
            for s in guests if s not in own
        }
        best = sorted((-v, s) for s, v in scores.items() if v > 0)[:5]
        want |= {(p, i, s, -v) for i, (v, s) in enumerate(best, start=1)}
    assert {tuple(r) for r in recommend_restaurants(b.table(spark, rows)).collect()} == want


def test_extract_never_singles_out_a_small_group(spark, scratch):
    draw = random.Random(3)
    rows = [
        b.table_row(
            f"O{i}", phone=f"p{draw.randrange(60)}", city=draw.choice(["Pune", " pune", None, "Agra"]),
            restaurant_name=draw.choice(["A", "A", "B", None]), order_date=dt.date(2023, 12, 1 + int(draw.random() ** 3 * 20)),
        )
        for i in range(500)
    ] + [b.table_row("alone", city="Goa"), b.table_row("undated", order_date=None)]
    table = b.table(spark, rows)
    released, counts = extract.write_extract(spark, table.withColumn("food_item", F.col("phone")), f"{scratch}/out", scratch)
    groups = defaultdict(set)
    for r in released.collect():
        groups[r["level"], r["city"], r["restaurant_name"], r["period_start"]].add(r["food_item"])
    assert {level for level, *_ in groups} >= {1, 2} and min(map(len, groups.values())) >= 10
    total = counts.first()
    assert total["orders"] == 501 and total["withheld"] == 501 - released.count() >= 1


def _token(spark, text):
    return spark.range(1).select(phone_token(F.lit(text))).first()[0]


def _report_rows(table):
    return {name: [tuple(r) for r in df.collect()] for name, df in reports.all_reports(table).items() if name != "city_revenue"}
