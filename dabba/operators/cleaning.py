"""Cleaning and enrichment of clean lines into order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions import (
    city_of,
    is_weekend,
    lower_status,
    mask_name,
    order_date,
    order_hour,
    parse_order_time,
    phone_token,
    price_bucket,
    standard_name,
)
from dabba.operators.repeats import split_repeats
from dabba.schema import DEFAULT_TS_FORMAT, TRANSFORMED_COLUMNS


def keep_first_per_order(lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Within each batch, the line with the lowest ``line_no`` of every ``order_id``.

    Ids compare as exact text, and all null ids of a batch form one group. Spark plans the
    ``row_number() == 1`` filter with a partial group limit before the shuffle, so a hot id
    (or the null group) reaches the final task as at most one row per map task.

    With the ``repeated_keys`` of (batch_id, order_id) only the lines of repeated orders are shuffled;
    all others stay in the tasks that read them.
    """
    if repeated is not None:
        several, alone = split_repeats(lines, ["batch_id", "order_id"], repeated)
        return alone.unionByName(keep_first_per_order(several).hint("rebalance", "batch_id"))
    w = Window.partitionBy("batch_id", "order_id").orderBy("line_no")
    return lines.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def kept_ratings(clean_lines: DataFrame) -> DataFrame:
    """(batch_id, order_id, rating) of each kept line, the rating possibly null.

    Only numbers are carried, so this is one hash aggregate with a map-side partial step
    (``min_by`` picks the rating of the lowest line_no), with no sort.
    """
    return clean_lines.groupBy("batch_id", "order_id").agg(
        F.min_by("rating", "line_no").alias("rating")
    )


def dedup_orders(clean_lines: DataFrame) -> DataFrame:
    """Kept lines with the number of redeliveries removed from their batch.

    Only the key is needed, so one hash aggregate per (batch_id, order_id) gives both the
    kept line (least line_no) and the group's size; removals per batch are the sizes summed
    less one per group, joined back from a table of one row per batch.
    """
    groups = clean_lines.groupBy("batch_id", "order_id").agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("_lines")
    )
    removed = groups.groupBy("batch_id").agg(
        (F.sum("_lines") - F.count("*")).alias("removed_in_batch")
    )
    return groups.join(removed, "batch_id").select(
        "batch_id", "line_no", "order_id", "removed_in_batch"
    )


def standardise_text(lines: DataFrame) -> DataFrame:
    """Strip and title-case restaurant and dish; strip and lower-case the status."""
    return (
        lines.withColumn("restaurant_name", standard_name("restaurant_name"))
        .withColumn("food_item", standard_name("food_item"))
        .withColumn("order_status", lower_status("order_status"))
    )


def mask_pii(lines: DataFrame) -> DataFrame:
    """Mask the name, tokenise the phone, keep only the city of the address."""
    return (
        lines.withColumn("customer_name", mask_name("customer_name"))
        .withColumn("phone", phone_token("phone"))
        .withColumn("city", city_of("address"))
        .drop("address")
    )


def derive_time_features(lines: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """Parse the order time (zone-less) and derive hour, date and the weekend flag."""
    ts = parse_order_time("order_timestamp", fmt)
    return (
        lines.withColumn("order_timestamp", ts)
        .withColumn("order_hour", order_hour("order_timestamp"))
        .withColumn("order_date", order_date("order_timestamp"))
        .withColumn("is_weekend", is_weekend("order_timestamp"))
    )


def add_price_bucket(lines: DataFrame) -> DataFrame:
    return lines.withColumn("price_bucket", price_bucket("price"))


def batch_medians(rows: DataFrame) -> DataFrame:
    """Exact median rating per batch, over non-null ratings of all statuses.

    ``median`` interpolates between the two middle values; ``percentile_approx`` would not.
    Its buffer is a value-to-count map, combined map-side, so it grows with the distinct
    ratings of a batch, not with its rows. The result has one row per batch and is joined
    back, never computed over a window spanning a whole batch.
    """
    return rows.groupBy("batch_id").agg(F.median("rating").alias("batch_median"))


def impute_rating(rows: DataFrame) -> DataFrame:
    """Fill null ratings with the batch median; a batch without ratings stays null.

    The medians, one short row per batch file, are sent to the rows, which are not shuffled.
    """
    return (
        rows.join(F.broadcast(batch_medians(rows)), "batch_id", "left")
        .withColumn("rating", F.coalesce("rating", "batch_median"))
    )


def shape_rows(
    clean_lines: DataFrame, fmt: str = DEFAULT_TS_FORMAT, repeated: DataFrame | None = None
) -> DataFrame:
    """Standardise, mask, dedup and derive: order rows whose ratings are not yet filled.

    Lines are masked before a dedup shuffle of all lines, which then moves a city instead of a full
    address. With ``repeated`` keys few lines move, and they are masked once it is known which ones stay.
    """
    if repeated is None:
        kept = keep_first_per_order(mask_pii(standardise_text(clean_lines)))
    else:
        kept = mask_pii(standardise_text(keep_first_per_order(clean_lines, repeated)))
    return add_price_bucket(derive_time_features(kept, fmt))


def transform_lines(
    clean_lines: DataFrame, fmt: str = DEFAULT_TS_FORMAT, repeated: DataFrame | None = None
) -> DataFrame:
    """Clean lines of accepted batches to order rows, one per (batch_id, order_id).

    Standardise, mask, dedup, derive and impute, in that order; everything but the dedup
    shuffle and the per-batch median is one shuffle-free projection. For ``repeated`` see
    ``keep_first_per_order``.
    """
    return impute_rating(shape_rows(clean_lines, fmt, repeated)).select(*TRANSFORMED_COLUMNS)


# Text columns stored as null rather than empty.
EMPTY_AS_NULL = ("restaurant_name", "food_item", "city")


def to_table_rows(transformed: DataFrame, loaded_at) -> DataFrame:
    """Transformed rows in the order table's shape, ``batch_id`` kept in front.

    Empty restaurant, dish or city text becomes null, the weekend flag becomes 1/0 and
    ``loaded_at`` (a Column, one value per batch) is stamped on.
    """
    from dabba.schema import TABLE_COLUMNS

    def shaped(c: str):
        if c in EMPTY_AS_NULL:
            return F.nullif(F.col(c), F.lit("")).alias(c)
        if c == "is_weekend":
            return F.col(c).cast("int").alias(c)
        if c == "loaded_at":
            return loaded_at.cast("timestamp_ntz").alias(c)
        return F.col(c)

    return transformed.select("batch_id", *[shaped(c) for c in TABLE_COLUMNS])
