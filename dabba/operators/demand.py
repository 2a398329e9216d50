"""Daily order forecasts per restaurant.

A restaurant's forecast is its recent daily level times a factor for the weekday. Recent orders weigh
more: an order's weight halves every ``HALF_LIFE`` days. The weekday factor is that of all restaurants,
moved toward the restaurant's own as far as its orders back it.

Weekdays are told apart by their distance from the last known date, modulo seven (``phase``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 28
HALF_LIFE = 42.0
# Orders that a restaurant's own weekday pattern must outweigh.
PATTERN_PRIOR = 20.0

_FADE = 0.5 ** (1 / HALF_LIFE)


def _open_weight(phase: int) -> Column:
    """The weights of all days with this phase since the restaurant's first order, added up."""
    days = F.greatest(F.ceil((F.col("open_days") - phase) / 7), F.lit(0))
    return F.lit(_FADE**phase) * (1 - F.pow(F.lit(_FADE**7), days)) / (1 - _FADE**7)


def _exact_sum(values: Column) -> Column:
    """A sum that doesn't depend on the order of the rows, to twelve decimals."""
    return F.sum(values.cast("decimal(28,12)")).cast("double")


def forecast_orders(table: DataFrame, as_of: dt.date | None = None, horizon: int = HORIZON) -> DataFrame:
    """Expected orders per restaurant for each of the ``horizon`` dates after ``as_of``.

    ``as_of`` is the last date whose orders count; by default it lies ``horizon`` days before the
    table's last order, so that the forecast can be compared with what came. Restaurants without an
    order by then get no row, and a table without dated orders gives none at all.
    """
    orders = table.where("restaurant_name is not null and order_date is not null")
    if as_of is None:
        last = orders.agg(F.max("order_date")).first()[0]
        as_of = last and last - dt.timedelta(days=horizon)
    end = F.lit(as_of).cast("date")

    age = F.datediff(end, "order_date")
    known = orders.where(F.col("order_date") <= end).select("restaurant_name", age.alias("age"))
    weight = F.pow(F.lit(_FADE), F.col("age"))
    by_phase = [_exact_sum(F.when(F.col("age") % 7 == p, weight).otherwise(0.0)).alias(f"orders{p}") for p in range(7)]
    sums = known.groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("n"), (F.max("age") + 1).alias("open_days"), *by_phase
    )
    sums = sums.withColumns({f"days{p}": _open_weight(p) for p in range(7)})
    ordered = sum((F.col(f"orders{p}") for p in range(7)), F.lit(0.0))
    opened = sum((F.col(f"days{p}") for p in range(7)), F.lit(0.0))
    # The span starts with an order, which would make a new restaurant look busier than it is.
    levels = sums.withColumn("level", ordered / opened * (F.col("n") - 0.5) / F.col("n"))

    shares = [
        (_exact_sum(F.col(f"orders{p}")) / _exact_sum(F.col("level") * F.col(f"days{p}"))).alias(f"p{p}") for p in range(7)
    ]
    pattern = [1.0 if share is None else share for share in levels.agg(*shares).first()]

    def expected(phase: int) -> Column:
        usual = F.col("level") * pattern[phase]
        own = (F.col(f"orders{phase}") + PATTERN_PRIOR) / (usual * F.col(f"days{phase}") + PATTERN_PRIOR)
        return usual * own

    days = F.array(
        *[
            F.struct(F.date_add(end, ahead).alias("order_date"), expected(-ahead % 7).alias("expected_orders"))
            for ahead in range(1, horizon + 1)
        ]
    )
    return levels.select("restaurant_name", F.explode(days).alias("day")).select("restaurant_name", "day.*")
