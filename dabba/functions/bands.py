"""Price bands with right-closed bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dabba.functions._cols import as_col

# Upper bounds (inclusive) of each band; prices above the last bound are the top band.
DEFAULT_BANDS = (("budget", 200.0), ("mid", 500.0), ("premium", 800.0))
TOP_BAND = "luxury"


def price_bucket(
    c: str | Column, bands: tuple = DEFAULT_BANDS, top: str = TOP_BAND, floor: float = 0.0
) -> Column:
    """Band of a price: (floor, b1] first band, (b1, b2] second, ..., above the last ``top``.

    Zero, negative, null and NaN prices get no band. ``width_bucket`` and ``Bucketizer`` are
    left-closed, so they would put 200 in the second band.
    """
    price = as_col(c)
    expr = F.when(price > bands[-1][1], F.lit(top))
    for i in range(len(bands) - 1, 0, -1):
        expr = expr.when(price > bands[i - 1][1], F.lit(bands[i][0]))
    expr = expr.when(price > floor, F.lit(bands[0][0]))
    return F.when(F.isnan(price), F.lit(None).cast("string")).otherwise(expr)
