"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Most texts are told apart by their length or their first characters. Only texts whose length
and prefix both occur more than once are hashed in full. The two earlier levels travel as
fixed-size bitmaps of repeated lengths and prefixes, so no text is ever shuffled; what is
shuffled is one short key per document.

Rows with equal texts form a group; a null text counts as empty. The row with the largest id
stays, nulls last; of rows that repeat both id and text one stays. An empty table gives an
empty result. Texts of any length are compared whole. Other columns of the table may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.membership import key_bitmap, with_maybe

PREFIX_CHARS = 256


def _repeated(keys: DataFrame, key: str) -> DataFrame:
    return key_bitmap(keys.groupBy(key).count().where("count > 1"), key)


def content_keys(docs: DataFrame, text_col: str = "text", prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """``docs`` with ``content_key``, equal for two rows if and only if their texts are equal.

    The key is the SHA-256 of a text that may have a copy (``maybe_copied``). Any other text has
    a length or a prefix hash that no second row has, and these two make its key.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumn("_length", F.octet_length(text))
    lengths = _repeated(keyed.select("_length"), "_length")
    keyed = with_maybe(keyed, "_length", lengths, "_same_length")
    prefix = F.xxhash64("_length", F.substring(text, 1, prefix_chars))
    keyed = keyed.withColumn("_prefix", F.when(F.col("_same_length"), prefix))
    prefixes = _repeated(keyed.where("_same_length").select("_prefix"), "_prefix")
    keyed = with_maybe(keyed, "_prefix", prefixes, "_same_prefix")
    maybe = F.col("_same_length") & F.col("_same_prefix")
    own = F.concat_ws(":", F.hex("_length"), F.hex("_prefix"))
    return (
        keyed.withColumn("maybe_copied", maybe)
        .withColumn("content_key", F.when(maybe, F.sha2(text, 256)).otherwise(own))
        .drop("_length", "_same_length", "_prefix", "_same_prefix")
    )


def mark_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: id, ``carry`` columns, ``keep_id``, ``group_size``, ``kept``."""
    columns = dict.fromkeys([id_col, text_col, *carry])
    keyed = content_keys(docs.select(*columns), text_col).select(
        F.col(id_col).alias("_id"),
        F.col("content_key").alias("_key"),
        *[F.col(c).alias(f"_carry_{c}") for c in carry],
    )
    groups = keyed.groupBy("_key").agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    copy = F.row_number().over(Window.partitionBy("_key", "_id").orderBy(F.lit(1)))
    return (
        keyed.withColumn("_copy", copy)
        .join(groups, "_key")
        .select(
            F.col("_id").alias(id_col),
            *[F.col(f"_carry_{c}").alias(c) for c in carry],
            "keep_id",
            "group_size",
            (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
        )
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id.

    Texts without a possible copy pass straight through; only the others are shuffled.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    keyed = content_keys(rows, f"row.`{text_col}`")
    copied = keyed.where("maybe_copied").select("row", F.col(f"row.`{id_col}`").alias("id"), "content_key")
    keep = copied.groupBy("content_key").agg(F.max("id").alias("keep"))
    stay = copied.join(keep, "content_key").where(F.col("id").eqNullSafe(F.col("keep")))
    return keyed.where("not maybe_copied").select("row.*").union(stay.dropDuplicates(["content_key"]).select("row.*"))
