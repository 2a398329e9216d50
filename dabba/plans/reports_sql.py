"""DuckDB SQL stating what the reports return over ``warehouse_orders``.

Sums are taken in whole hundredths (ten-thousandths for ratings) and means are rounded with
integer arithmetic, halves away from zero, so the statement is exact.
"""

from __future__ import annotations


def _mean(units: str, n: str, scale: int) -> str:
    d = f"({n} * {scale})"
    return f"CASE WHEN {n} > 0 THEN sign({units}) * ((2 * abs({units}) + {d}) // (2 * {d})) / 100.0 END"


P = "CAST(round(price * 100) AS BIGINT)"
R = "CAST(round(rating * 10000) AS BIGINT)"
AVG_PRICE = _mean("sum(" + P + ")", "count(price)", 1)
AVG_RATING = _mean("sum(" + R + ")", "count(rating)", 100)
REVENUE = f"sum({P}) / 100.0"


def _top_restaurants(where: str) -> str:
    return f"""
SELECT restaurant_name, count(order_id) AS total_orders, {REVENUE} AS total_revenue,
       {AVG_PRICE} AS avg_order_value, {AVG_RATING} AS avg_rating
FROM warehouse_orders WHERE order_status = 'completed' {where}
GROUP BY restaurant_name
ORDER BY sum({P}) DESC NULLS LAST, restaurant_name ASC NULLS LAST
LIMIT 5
"""


TOP_RESTAURANTS_SQL = _top_restaurants("")

DAILY_REPORT_SQL = _top_restaurants(
    "AND order_date = (SELECT max(order_date) FROM warehouse_orders)"
)

STATUS_DISTRIBUTION_SQL = """
SELECT order_status, count(*) AS count,
       ((20000 * count(*) + (SELECT count(*) FROM warehouse_orders))
         // (2 * (SELECT count(*) FROM warehouse_orders))) / 100.0 AS percentage
FROM warehouse_orders GROUP BY order_status
"""

PEAK_HOURS_SQL = f"""
SELECT order_hour, count(order_id) AS total_orders, {AVG_PRICE} AS avg_order_value
FROM warehouse_orders WHERE order_status = 'completed'
GROUP BY order_hour
ORDER BY count(order_id) DESC, order_hour ASC NULLS LAST
LIMIT 5
"""

WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(order_id) AS total_orders, {REVENUE} AS total_revenue, {AVG_PRICE} AS avg_order_value
FROM warehouse_orders WHERE order_status = 'completed'
GROUP BY is_weekend
"""

PRICE_BUCKET_VOLUME_SQL = f"""
SELECT price_bucket, count(order_id) AS total_orders, {REVENUE} AS total_revenue
FROM warehouse_orders WHERE order_status = 'completed' AND price_bucket IS NOT NULL
GROUP BY price_bucket
"""

CANCELLATION_RATE_SQL = """
WITH g AS (
  SELECT restaurant_name, count(order_id) AS total_orders,
         count_if(order_status = 'cancelled') AS cancelled_orders
  FROM warehouse_orders GROUP BY restaurant_name
)
SELECT restaurant_name, total_orders, cancelled_orders,
       ((20000 * cancelled_orders + total_orders) // (2 * total_orders)) / 100.0 AS cancellation_rate_pct
FROM g WHERE total_orders >= 10
ORDER BY cancellation_rate_pct DESC, restaurant_name ASC NULLS LAST
LIMIT 5
"""

CITY_REVENUE_SQL = f"""
SELECT city, count(order_id) AS total_orders, {REVENUE} AS total_revenue, {AVG_RATING} AS avg_rating
FROM warehouse_orders WHERE order_status = 'completed'
GROUP BY city
"""

LOAD_AUDIT_SQL = f"""
SELECT count(*) AS total_orders, count(DISTINCT restaurant_name) AS unique_restaurants,
       {AVG_PRICE} AS avg_order_value, min(order_date) AS earliest_date, max(order_date) AS latest_date
FROM warehouse_orders
"""

REPORT_SUITE_SQL = f"""
SELECT 'top_restaurants' AS report, (SELECT count(*) FROM ({TOP_RESTAURANTS_SQL})) AS rows
UNION ALL SELECT 'status_distribution', (SELECT count(*) FROM ({STATUS_DISTRIBUTION_SQL}))
UNION ALL SELECT 'peak_hours', (SELECT count(*) FROM ({PEAK_HOURS_SQL}))
UNION ALL SELECT 'weekend_vs_weekday', (SELECT count(*) FROM ({WEEKEND_VS_WEEKDAY_SQL}))
UNION ALL SELECT 'price_bucket_volume', (SELECT count(*) FROM ({PRICE_BUCKET_VOLUME_SQL}))
UNION ALL SELECT 'cancellation_rate', (SELECT count(*) FROM ({CANCELLATION_RATE_SQL}))
UNION ALL SELECT 'city_revenue', (SELECT count(*) FROM ({CITY_REVENUE_SQL}))
"""
