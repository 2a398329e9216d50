"""The restaurant recommendations in SQL, customer by customer."""

RESTAURANT_RECOMMENDATIONS_SQL = """
WITH v AS (
  SELECT DISTINCT phone, restaurant_name FROM warehouse_orders
  WHERE order_status = 'completed' AND restaurant_name IS NOT NULL AND phone IS NOT NULL
),
n AS (SELECT restaurant_name, count(*) AS customers FROM v GROUP BY 1),
sim AS (
  SELECT a.restaurant_name AS a, b.restaurant_name AS b,
         count(*) / sqrt(any_value(x.customers)::DOUBLE * any_value(y.customers)) AS similarity
  FROM v a JOIN v b ON a.phone = b.phone AND a.restaurant_name <> b.restaurant_name
  JOIN n x ON x.restaurant_name = a.restaurant_name JOIN n y ON y.restaurant_name = b.restaurant_name
  GROUP BY 1, 2
),
scored AS (
  SELECT v.phone, sim.b AS restaurant_name, round(sum(similarity::DECIMAL(18, 16))::DOUBLE, 6) AS score
  FROM v JOIN sim ON sim.a = v.restaurant_name GROUP BY 1, 2
),
ranked AS (
  SELECT phone, CAST(row_number() OVER (PARTITION BY phone ORDER BY score DESC, restaurant_name) AS INTEGER) AS position,
         restaurant_name, score
  FROM scored ANTI JOIN v USING (phone, restaurant_name) WHERE score > 0
)
SELECT * FROM ranked WHERE position <= 5
"""
