"""DuckDB SQL stating what the table jobs return, where no batch-by-batch decision is needed."""

from __future__ import annotations

from dabba.operators.cleaning_sql import TRANSFORMED_CTE_SQL

TABLE_COLS = (
    "order_id, customer_name, phone, restaurant_name, food_item, price, order_status, "
    "order_timestamp, order_hour, order_date, is_weekend, price_bucket, rating, city, loaded_at"
)

KEY_CONFLICTS_SQL = f"""WITH {TRANSFORMED_CTE_SQL},
c AS (
  SELECT batch_id, order_id FROM transformed
  WHERE order_id IS NOT NULL AND order_id IN (SELECT order_id FROM warehouse_orders)
)
SELECT batch_id, order_id, count(*) OVER (PARTITION BY batch_id) AS conflicts_in_batch FROM c
"""

REPLAY_SKIP_LOAD_SQL = f"""WITH {TRANSFORMED_CTE_SQL},
fresh AS (
  SELECT * FROM stamped
  WHERE order_id IS NOT NULL
    AND order_id NOT IN (SELECT order_id FROM warehouse_orders WHERE order_id IS NOT NULL)
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id) AS rn FROM fresh
  ) WHERE rn = 1
)
SELECT {TABLE_COLS} FROM warehouse_orders
UNION ALL SELECT {TABLE_COLS} FROM firsts
UNION ALL SELECT {TABLE_COLS} FROM stamped WHERE order_id IS NULL
"""

UPSERT_ORDERS_SQL = f"""WITH {TRANSFORMED_CTE_SQL},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC) AS rn
    FROM stamped WHERE order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT {TABLE_COLS} FROM warehouse_orders
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM latest)
UNION ALL SELECT {TABLE_COLS} FROM latest
UNION ALL SELECT {TABLE_COLS} FROM stamped WHERE order_id IS NULL
"""

PARTITIONED_LAYOUT_SQL = """
SELECT order_date, count(*) AS rows FROM warehouse_orders GROUP BY order_date
"""

_P = "CAST(round(price * 100) AS BIGINT)"
_R = "CAST(round(rating * 10000) AS BIGINT)"

REVENUE_ROLLUP_SQL = f"""
SELECT order_date, restaurant_name, count(order_id) AS total_orders,
       count(price) AS priced_orders, sum({_P}) / 100.0 AS revenue,
       count(rating) AS rated_orders, sum({_R}) / 10000.0 AS rating_sum
FROM warehouse_orders WHERE order_status = 'completed'
GROUP BY order_date, restaurant_name
"""
