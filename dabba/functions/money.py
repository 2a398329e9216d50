"""Exact money arithmetic.

A sum of doubles depends on the order Spark adds them in, so it can change with the
partitioning. Prices carry two decimals, so we sum whole hundredths as ``bigint`` (exact, and
an overflow fails the job under ANSI mode), then round means and shares with integer
division, halves away from zero, and turn the result into a double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dabba.functions._cols import as_col

PRICE_DECIMALS = 2
# Ratings have one decimal, but a median of two ratings may have two; four leaves room.
RATING_DECIMALS = 4


def units(c: str | Column, decimals: int = PRICE_DECIMALS) -> Column:
    """The value as a whole number of 10**-decimals units."""
    return F.round(as_col(c) * (10**decimals)).cast("long")


def units_to_double(c: str | Column, decimals: int = PRICE_DECIMALS) -> Column:
    return as_col(c) / float(10**decimals)


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_half_away(num: str | Column, den: str | Column) -> Column:
    """Integer ``num / den`` rounded to the nearest integer, halves away from zero.

    Null when ``den`` is zero or null.
    """
    n, d = as_col(num), as_col(den)
    q = _idiv(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def rounded_mean(sum_units: str | Column, count: str | Column, decimals: int) -> Column:
    """Mean of values summed as 10**-decimals units, rounded to two decimals, as a double."""
    scale = 10 ** (decimals - 2)
    return round_half_away(sum_units, as_col(count) * scale) / 100.0


def rounded_pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded to two decimals, halves away from zero, as a double."""
    return round_half_away(as_col(part) * 10000, whole) / 100.0
