"""A fixed-size bitmap that tells for certain which keys are *not* in a set.

The bitmap has ``SLOTS`` bits whatever the size of the set, so it can always be broadcast.
A key whose bit is unset is surely absent; a key whose bit is set may be present and needs an
exact test. More keys only mean more exact tests, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^26 bits are 8 MB in 2,048 pieces of 4 KB.
SLOTS = 2**26


def _slot(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def key_bitmap(keys: DataFrame, key: str) -> DataFrame:
    """Rows (piece, bits) of the bitmap over column ``key`` of ``keys``."""
    slots = keys.select(_slot(key).alias("slot"))
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("_piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")
    )


def with_maybe(df: DataFrame, key: Column | str, bitmap: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: false if ``key`` is surely not in the bitmap's set."""
    position = F.bitmap_bit_position(_slot(key)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = byte.cast("int").bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0
    return (
        df.withColumn("_piece", F.bitmap_bucket_number(_slot(key)))
        .join(F.broadcast(bitmap), "_piece", "left")
        .withColumn(name, F.coalesce(is_set, F.lit(False)))
        .drop("_piece", "_bits")
    )
