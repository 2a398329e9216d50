"""Column lists, declared schemas and the constants of the validation rules."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns every order batch file must carry, in the order errors name them.
ORDER_COLUMNS = (
    "order_id",
    "customer_name",
    "phone",
    "address",
    "restaurant_name",
    "food_item",
    "price",
    "order_status",
    "order_timestamp",
    "rating",
)

# Columns that are numbers in the feed; the rest of ORDER_COLUMNS are text.
NUMERIC_ORDER_COLUMNS = ("price", "rating")
TEXT_ORDER_COLUMNS = tuple(c for c in ORDER_COLUMNS if c not in NUMERIC_ORDER_COLUMNS)

# Order statuses a clean line may carry; compared exactly (case and spaces matter).
VALID_STATUSES = ("completed", "cancelled", "refunded")

# Text read as missing in a CSV field, matched exactly (the default NA tokens of pandas).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Ratings outside this closed range are dirty.
RATING_MIN = 1.0
RATING_MAX = 5.0

# A batch whose dirty share is strictly above this percentage raises an alert.
DIRTY_ALERT_PCT = 30.0

# Format of order_timestamp text in the feed.
DEFAULT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Names of the quarantine rules, in the order they are reported.
RULE_NAMES = (
    "negative_price",
    "invalid_status",
    "rating_out_of_range",
    "missing_customer_name",
    "missing_phone",
    "missing_address",
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("food_item", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_timestamp", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)

HEADERS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

# The keyed order table, in its stored column order.
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("food_item", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_timestamp", T.TimestampNTZType()),
        T.StructField("order_hour", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("price_bucket", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
TABLE_COLUMNS = tuple(f.name for f in TABLE_SCHEMA.fields)

# A transformed batch row: the table's columns before loading, keyed by (batch_id, order_id).
TRANSFORMED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("food_item", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_timestamp", T.TimestampNTZType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("order_hour", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("price_bucket", T.StringType()),
    ]
)
TRANSFORMED_COLUMNS = tuple(f.name for f in TRANSFORMED_SCHEMA.fields)

LOAD_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)
