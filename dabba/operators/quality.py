"""Validation: header check, the quarantine rules and the dirty-rate figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.schema import (
    DIRTY_ALERT_PCT,
    ORDER_COLUMNS,
    RATING_MAX,
    RATING_MIN,
    VALID_STATUSES,
)


def schema_check(headers: DataFrame, required: tuple = ORDER_COLUMNS) -> DataFrame:
    """Per batch file: required columns its header lacks, extra ones it carries, decision.

    Names compare exactly and position does not matter. Missing columns keep the required
    order; extras keep header order, each once.
    """
    req = F.array(*[F.lit(c) for c in required])
    header = F.col("header")
    missing = F.filter(req, lambda x: ~F.array_contains(header, x))
    extra = F.array_distinct(F.filter(header, lambda x: ~F.array_contains(req, x)))
    return headers.select(
        "batch_id",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("accepted"),
    )


def rule_flags(
    rating_min: float = RATING_MIN, rating_max: float = RATING_MAX
) -> list[tuple[str, Column]]:
    """The quarantine rules as two-valued flags, in report order.

    A comparison with null is null in Spark but false in the rules, so each flag is
    coalesced: a null price or rating passes, a null status fails. NaN passes the rating
    rule (Spark would otherwise rank NaN above 5).
    """
    price, status, rating = F.col("price"), F.col("order_status"), F.col("rating")
    out_of_range = F.when(F.isnan(rating), False).otherwise(
        (rating < rating_min) | (rating > rating_max)
    )
    return [
        ("negative_price", F.coalesce(price < 0, F.lit(False))),
        ("invalid_status", F.coalesce(~status.isin(*VALID_STATUSES), F.lit(True))),
        ("rating_out_of_range", F.coalesce(out_of_range, F.lit(False))),
        ("missing_customer_name", F.col("customer_name").isNull()),
        ("missing_phone", F.col("phone").isNull()),
        ("missing_address", F.col("address").isNull()),
    ]


def dirty_flag() -> Column:
    """True when any rule holds; never null."""
    flags = [f for _, f in rule_flags()]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def dirty_reasons() -> Column:
    """The names of the rules a line breaks, in report order."""
    named = F.array(*[F.when(flag, F.lit(name)) for name, flag in rule_flags()])
    return F.filter(named, lambda x: x.isNotNull())


def route_records(lines: DataFrame) -> DataFrame:
    """Add the ``dirty`` flag to every line."""
    return lines.withColumn("dirty", dirty_flag())


def split_clean_dirty(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean and the dirty lines, as two complementary outputs with the raw columns."""
    flagged = route_records(lines)
    clean = flagged.where(~F.col("dirty")).drop("dirty")
    dirty = flagged.where(F.col("dirty")).drop("dirty")
    return clean, dirty


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Every dirty line with the rules it broke."""
    return (
        lines.select("batch_id", "line_no", "order_id", dirty_reasons().alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def quarantine_summary(reasons: DataFrame) -> DataFrame:
    """Quarantined lines per batch and broken rule; a line breaking two rules counts twice."""
    return (
        reasons.select("batch_id", F.explode("reasons").alias("reason"))
        .groupBy("batch_id", "reason")
        .agg(F.count("*").alias("lines"))
    )


def dirty_rate(
    total: str | Column, dirty: str | Column, threshold: float = DIRTY_ALERT_PCT
) -> tuple[Column, Column]:
    """Unrounded dirty percentage (null for an empty batch) and the alert flag."""
    t = F.col(total) if isinstance(total, str) else total
    d = F.col(dirty) if isinstance(dirty, str) else dirty
    pct = F.when(t > 0, d * 100.0 / t)
    return pct, F.coalesce(pct > threshold, F.lit(False))
