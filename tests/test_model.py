"""The model-based rating fill learns a signal that the batch median cannot."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from dabba.operators import model
from dabba.schema import TRANSFORMED_SCHEMA


def rows_with_signal(spark, n=600, seed=7):
    """Made-up order rows whose rating depends on restaurant and dish, plus noise."""
    rnd = random.Random(seed)
    base = {"R0": 1.5, "R1": 3.0, "R2": 4.5}
    out = []
    for i in range(n):
        r = f"R{i % 3}"
        dish = f"D{i % 4}"
        rating = None if i % 17 == 0 else round(min(5.0, max(1.0, base[r] + (0.3 if dish == "D1" else 0) + rnd.uniform(-0.3, 0.3))), 1)
        out.append((
            f"b{i % 2}", f"O{i}", "Asha ***", "tok", r, dish, 100.0 + i % 50, "completed",
            dt.datetime(2024, 1, 1, i % 24), rating, "Pune", i % 24, dt.date(2024, 1, 1), False, "budget",
        ))
    return spark.createDataFrame(out, TRANSFORMED_SCHEMA)


def test_model_beats_median_on_held_out_rows(spark):
    err = model.holdout_error(rows_with_signal(spark), every=5).first()
    assert err["held_out_rows"] > 50
    assert err["model_mae"] < 0.5 * err["median_mae"]


def test_fill_keeps_given_ratings_and_fills_all_missing(spark):
    rows = rows_with_signal(spark)
    out = model.rating_model_impute(rows)
    assert out.count() == rows.count()
    assert out.where(F.col("rating").isNull()).count() == 0
    joined = out.join(rows.select("batch_id", "order_id", F.col("rating").alias("given")), ["batch_id", "order_id"])
    assert joined.where(F.col("given").isNotNull() & (F.col("given") != F.col("rating"))).count() == 0
    filled = joined.where(F.col("given").isNull()).select("rating").collect()
    assert filled and all(1.0 <= r[0] <= 5.0 for r in filled)
