"""Order-time features on zone-less timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dabba.functions._cols import as_col
from dabba.schema import DEFAULT_TS_FORMAT


def parse_order_time(c: str | Column, fmt: str = DEFAULT_TS_FORMAT) -> Column:
    """Parse text as TIMESTAMP_NTZ; non-null text not in ``fmt`` fails the job.

    ANSI mode raises on its own; without it the parse gives null, and the explicit error
    keeps the failure.
    """
    text = as_col(c)
    parsed = F.to_timestamp_ntz(text, F.lit(fmt))
    bad = F.raise_error(F.concat(F.lit(f"order time not in format {fmt}: "), text))
    return F.when(text.isNotNull() & parsed.isNull(), bad.cast("timestamp_ntz")).otherwise(parsed)


def order_hour(ts: str | Column) -> Column:
    return F.hour(as_col(ts))


def order_date(ts: str | Column) -> Column:
    return F.to_date(as_col(ts))


def is_weekend(ts: str | Column) -> Column:
    """True on Saturday and Sunday; a null time gives False (``weekday`` counts Monday as 0)."""
    return F.coalesce(F.weekday(as_col(ts)) >= 5, F.lit(False))
