"""DuckDB SQL stating what the cleaning and enrichment jobs return."""

from __future__ import annotations

from dabba.operators.quality_sql import CLEAN_CTE_SQL
from dabba.sources.feed_sql import FEED_CTES_SQL

_WS = r"[\s\x0b\x85\pZ]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def strip_sql(e: str) -> str:
    return rf"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def title_sql(e: str) -> str:
    runs = rf"regexp_extract_all(lower({e}), '([{_CASED}]+|[^{_CASED}]+)')"
    return f"array_to_string(list_transform({runs}, lambda x: upper(x[1]) || x[2:]), '')"


def name_sql(e: str) -> str:
    return title_sql(strip_sql(e))


MASK_NAME_SQL = rf"regexp_extract(customer_name, '[^\s\x0b\x85\pZ]+') || ' ***'"
PHONE_TOKEN_SQL = "substr(sha256(phone), 1, 16)"
_LAST_PART = "string_split(address, ',')[-1]"
CITY_SQL = f"coalesce({strip_sql(_LAST_PART)}, 'Unknown')"
TS_SQL = "strptime(order_timestamp, '%Y-%m-%d %H:%M:%S')"
BUCKET_SQL = """CASE WHEN isnan(price) THEN NULL
     WHEN price > 800 THEN 'luxury' WHEN price > 500 THEN 'premium'
     WHEN price > 200 THEN 'mid' WHEN price > 0 THEN 'budget' END"""

STANDARDISE_TEXT_SQL = f"""WITH {FEED_CTES_SQL}
SELECT batch_id, line_no, {name_sql('restaurant_name')} AS restaurant_name,
       {name_sql('food_item')} AS food_item, lower({strip_sql('order_status')}) AS order_status
FROM raw
"""

MASK_PII_SQL = f"""WITH {FEED_CTES_SQL}
SELECT batch_id, line_no, {MASK_NAME_SQL} AS customer_name, {PHONE_TOKEN_SQL} AS phone,
       {CITY_SQL} AS city
FROM raw
"""

DERIVE_TIME_FEATURES_SQL = f"""WITH {FEED_CTES_SQL}, t AS (SELECT batch_id, line_no, {TS_SQL} AS ts FROM raw)
SELECT batch_id, line_no, ts AS order_timestamp, CAST(hour(ts) AS INTEGER) AS order_hour,
       CAST(ts AS DATE) AS order_date, coalesce(isodow(ts) >= 6, false) AS is_weekend
FROM t
"""

PRICE_BUCKET_SQL = f"""WITH {FEED_CTES_SQL}
SELECT batch_id, line_no, price, {BUCKET_SQL} AS price_bucket FROM raw
"""

# kept: the first clean line of every (batch_id, order_id); nulls form one group.
KEPT_CTE_SQL = f"""{CLEAN_CTE_SQL},
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, order_id ORDER BY line_no) AS rn FROM clean
  ) WHERE rn = 1
),
medians AS (SELECT batch_id, median(rating) AS batch_median FROM kept GROUP BY batch_id)
"""

DEDUP_ORDERS_SQL = f"""WITH {KEPT_CTE_SQL},
removed AS (
  SELECT c.batch_id, c.n - k.n AS removed_in_batch
  FROM (SELECT batch_id, count(*) AS n FROM clean GROUP BY batch_id) c
  JOIN (SELECT batch_id, count(*) AS n FROM kept GROUP BY batch_id) k ON c.batch_id = k.batch_id
)
SELECT k.batch_id, k.line_no, k.order_id, r.removed_in_batch
FROM kept k JOIN removed r ON k.batch_id = r.batch_id
"""

IMPUTE_RATING_SQL = f"""WITH {KEPT_CTE_SQL}
SELECT k.batch_id, k.order_id, coalesce(k.rating, m.batch_median) AS rating, m.batch_median
FROM kept k JOIN medians m ON k.batch_id = m.batch_id
"""

# transformed: order rows of transform_batches.
TRANSFORMED_CTE_SQL = f"""{KEPT_CTE_SQL},
transformed AS (
  SELECT k.batch_id, k.order_id, {MASK_NAME_SQL} AS customer_name, {PHONE_TOKEN_SQL} AS phone,
         {name_sql('restaurant_name')} AS restaurant_name, {name_sql('food_item')} AS food_item,
         k.price, lower({strip_sql('order_status')}) AS order_status,
         {TS_SQL} AS order_timestamp, coalesce(k.rating, m.batch_median) AS rating,
         {CITY_SQL} AS city, CAST(hour({TS_SQL}) AS INTEGER) AS order_hour,
         CAST({TS_SQL} AS DATE) AS order_date, coalesce(isodow({TS_SQL}) >= 6, false) AS is_weekend,
         {BUCKET_SQL} AS price_bucket
  FROM kept k JOIN medians m ON k.batch_id = m.batch_id
),
stamped AS (
  SELECT t.batch_id, t.order_id, t.customer_name, t.phone,
         nullif(t.restaurant_name, '') AS restaurant_name, nullif(t.food_item, '') AS food_item,
         t.price, t.order_status, t.order_timestamp, t.order_hour, t.order_date,
         CAST(t.is_weekend AS INTEGER) AS is_weekend, t.price_bucket, t.rating,
         nullif(t.city, '') AS city, date_trunc('second', h.header_received_at) AS loaded_at
  FROM transformed t JOIN hdr h ON t.batch_id = h.batch_id
)
"""

TRANSFORM_BATCHES_SQL = f"WITH {TRANSFORMED_CTE_SQL} SELECT * FROM transformed"
