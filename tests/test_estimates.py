"""Sketch estimates stay within their allowed error of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from dabba import jobs
from dabba.operators import cleaning


def lower_quantile(values, q):
    """Smallest value whose share of values at or below it is at least q."""
    v = sorted(values)
    return v[max(0, math.ceil(q * len(v)) - 1)]


def test_distinct_customers_within_five_percent(spark, sf001):
    est = {r["restaurant_name"]: r for r in jobs.approx_distinct_customers(spark, sf001).collect()}
    rows = jobs._transformed(spark, sf001).groupBy("restaurant_name").agg(
        F.count("*").alias("orders"), F.count_distinct("phone").alias("exact")
    ).collect()
    assert len(rows) == len(est)
    for r in rows:
        e = est[r["restaurant_name"]]
        assert e["orders"] == r["orders"]
        assert abs(e["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_price_quantiles_within_one_percent(spark, sf001):
    est = {r["city"]: r for r in jobs.approx_price_quantiles(spark, sf001).collect()}
    prices = defaultdict(list)
    for r in jobs._transformed(spark, sf001).where(
        (F.col("order_status") == "completed") & F.col("price").isNotNull()
    ).select("city", "price").collect():
        prices[r["city"]].append(r["price"])
    assert set(prices) == set(est)
    for city, vals in prices.items():
        e = est[city]
        assert e["orders"] == len(vals)
        for q, col in ((0.5, "p50_price"), (0.9, "p90_price")):
            exact = lower_quantile(vals, q)
            assert abs(e[col] - exact) <= 0.01 * abs(exact), (city, q)


def test_rating_median_within_five_percent(spark, sf001):
    est = {r["batch_id"]: r for r in jobs.approx_rating_median(spark, sf001).collect()}
    exact = {r["batch_id"]: r for r in cleaning.batch_medians(jobs._kept(spark, sf001)).collect()}
    assert set(est) == set(exact)
    for b, r in exact.items():
        if r["batch_median"] is None:
            assert est[b]["median_estimate"] is None and est[b]["rated_rows"] == 0
        else:
            assert abs(est[b]["median_estimate"] - r["batch_median"]) <= 0.05 * r["batch_median"]
