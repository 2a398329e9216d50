"""The released rows of the anonymous extract in SQL, level by level."""

ANONYMOUS_EXTRACT_SQL = r"""
WITH o AS (
  SELECT row_number() OVER () AS id, * REPLACE (lower(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS city),
         CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM warehouse_orders WHERE order_date IS NOT NULL
),
c1 AS (SELECT city, restaurant_name, order_date FROM o GROUP BY ALL HAVING count(DISTINCT phone) >= 10),
l1 AS (
  SELECT o.* FROM o JOIN c1 ON o.city IS NOT DISTINCT FROM c1.city
    AND o.restaurant_name IS NOT DISTINCT FROM c1.restaurant_name AND o.order_date = c1.order_date
),
r1 AS (SELECT * FROM o WHERE id NOT IN (SELECT id FROM l1)),
c2 AS (SELECT city, restaurant_name, month FROM r1 GROUP BY ALL HAVING count(DISTINCT phone) >= 10),
l2 AS (
  SELECT r1.* FROM r1 JOIN c2 ON r1.city IS NOT DISTINCT FROM c2.city
    AND r1.restaurant_name IS NOT DISTINCT FROM c2.restaurant_name AND r1.month = c2.month
),
r2 AS (SELECT * FROM r1 WHERE id NOT IN (SELECT id FROM l2)),
c3 AS (SELECT city, month FROM r2 GROUP BY ALL HAVING count(DISTINCT phone) >= 10),
l3 AS (SELECT r2.* FROM r2 JOIN c3 ON r2.city IS NOT DISTINCT FROM c3.city AND r2.month = c3.month)
SELECT 1 AS level, city, restaurant_name, order_date AS period_start, food_item, price_bucket, order_status, rating FROM l1
UNION ALL
SELECT 2, city, restaurant_name, month, food_item, price_bucket, order_status, rating FROM l2
UNION ALL
SELECT 3, city, NULL, month, food_item, price_bucket, order_status, rating FROM l3
"""
