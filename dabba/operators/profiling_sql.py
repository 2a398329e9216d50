"""DuckDB SQL stating what the profiling jobs return."""

from __future__ import annotations

from dabba.operators.cleaning_sql import name_sql, strip_sql
from dabba.operators.quality_sql import DIRTY_SQL
from dabba.sources.feed_sql import FEED_CTES_SQL

DUPLICATE_DELIVERIES_SQL = f"""WITH {FEED_CTES_SQL}
SELECT order_id, count(*) AS lines, count(DISTINCT batch_id) AS batches,
       count(DISTINCT row(customer_name, phone, address, restaurant_name, food_item, price,
                          order_status, order_timestamp, rating)) AS payloads,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM raw WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""WITH {FEED_CTES_SQL},
d AS (
  SELECT batch_id,
         epoch_us(received_at) - epoch_us(strptime(order_timestamp, '%Y-%m-%d %H:%M:%S')) AS us
  FROM raw
)
SELECT batch_id, count(*) AS lines, count(us) AS timed_lines,
       count_if(us > 86400000000) AS late_lines,
       CAST(floor(max(us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY batch_id
"""

_NULL_COUNTS = ",\n       ".join(
    f"count_if({c} IS NULL{' OR isnan(' + c + ')' if c in ('price', 'rating') else ''}) AS {c}"
    for c in (
        "order_id", "customer_name", "phone", "address", "restaurant_name", "food_item",
        "price", "order_status", "order_timestamp", "rating",
    )
)

FEED_NULL_PROFILE_SQL = f"""WITH {FEED_CTES_SQL},
agg AS (SELECT batch_id, count(*) AS lines, {_NULL_COUNTS} FROM raw GROUP BY batch_id),
u AS (
  UNPIVOT agg ON order_id, customer_name, phone, address, restaurant_name, food_item, price,
                 order_status, order_timestamp, rating
  INTO NAME column_name VALUE nulls
)
SELECT batch_id, column_name, lines, nulls, 100.0 * nulls / lines AS null_pct FROM u
"""

CITY_SPELLING_VARIANTS_SQL = f"""
SELECT lower({strip_sql('city')}) AS city_key, list_sort(list(DISTINCT city)) AS variants,
       count(*) AS rows
FROM warehouse_orders WHERE city IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT city) >= 2
"""

RESTAURANT_NAME_VARIANTS_SQL = f"""WITH {FEED_CTES_SQL}
SELECT {name_sql('restaurant_name')} AS restaurant_name,
       list_sort(list(DISTINCT restaurant_name)) AS variants, count(*) AS lines
FROM raw WHERE restaurant_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT restaurant_name) >= 2
"""

REPEAT_CUSTOMERS_SQL = """
SELECT phone, count(*) AS orders, count_if(order_status = 'completed') AS completed_orders,
       count(DISTINCT restaurant_name) AS restaurants, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM warehouse_orders WHERE phone IS NOT NULL
GROUP BY phone HAVING count(*) >= 2
"""

STATUS_CHANGES_SQL = f"""WITH {FEED_CTES_SQL}
SELECT order_id,
       first(order_status ORDER BY received_at, batch_id, line_no) AS first_status,
       last(order_status ORDER BY received_at, batch_id, line_no) AS last_status,
       count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
FROM norm WHERE NOT {DIRTY_SQL} AND order_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT order_status) >= 2
"""

LOAD_HISTORY_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT * FROM load_history),
ok AS (
  SELECT batch_id, min(started_at) AS s FROM h WHERE status = 'loaded' GROUP BY batch_id
),
okrow AS (
  SELECT h.batch_id, min(h.finished_at) AS finished_at, min(h.started_at) AS started_at
  FROM h JOIN ok ON h.batch_id = ok.batch_id AND h.started_at = ok.s AND h.status = 'loaded'
  GROUP BY h.batch_id
)
SELECT h.batch_id, count(*) AS attempts, count_if(h.status = 'failed') AS failed_attempts,
       coalesce(bool_or(h.status = 'loaded'), false) AS loaded, min(h.started_at) AS first_started_at,
       any_value(o.finished_at) AS loaded_at,
       any_value(CAST(date_diff('second', o.started_at, o.finished_at) AS BIGINT)) AS load_seconds
FROM h LEFT JOIN okrow o ON h.batch_id = o.batch_id
GROUP BY h.batch_id
"""
