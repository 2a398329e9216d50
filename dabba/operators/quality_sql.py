"""DuckDB SQL stating what the validation jobs return."""

from __future__ import annotations

from dabba.sources.feed_sql import FEED_CTES_SQL, REQUIRED_SQL

# The rules as two-valued SQL predicates, in report order.
RULES_SQL = [
    ("negative_price", "coalesce(price < 0, false)"),
    ("invalid_status", "coalesce(order_status NOT IN ('completed', 'cancelled', 'refunded'), true)"),
    ("rating_out_of_range", "coalesce(rating < 1.0 OR rating > 5.0, false)"),
    ("missing_customer_name", "customer_name IS NULL"),
    ("missing_phone", "phone IS NULL"),
    ("missing_address", "address IS NULL"),
]
DIRTY_SQL = "(" + " OR ".join(p for _, p in RULES_SQL) + ")"
REASONS_SQL = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {p} THEN '{n}' END" for n, p in RULES_SQL)
    + "], lambda x: x IS NOT NULL)"
)

SCHEMA_CHECK_SQL = f"""
SELECT batch_id,
       list_filter({REQUIRED_SQL}, lambda x: NOT list_contains(header, x)) AS missing_columns,
       list_filter(header, lambda x, i: NOT list_contains({REQUIRED_SQL}, x)
                                   AND list_position(header, x) = i) AS extra_columns,
       len(list_filter({REQUIRED_SQL}, lambda x: NOT list_contains(header, x))) = 0 AS accepted
FROM feed_headers
"""

ROUTE_RECORDS_SQL = f"WITH {FEED_CTES_SQL} SELECT batch_id, line_no, {DIRTY_SQL} AS dirty FROM norm"

QUARANTINE_REASONS_SQL = f"""WITH {FEED_CTES_SQL}
SELECT batch_id, line_no, order_id, {REASONS_SQL} AS reasons FROM accepted WHERE {DIRTY_SQL}
"""

QUARANTINE_SUMMARY_SQL = f"""WITH {FEED_CTES_SQL},
r AS (SELECT batch_id, unnest({REASONS_SQL}) AS reason FROM accepted WHERE {DIRTY_SQL})
SELECT batch_id, reason, count(*) AS lines FROM r GROUP BY batch_id, reason
"""

# Clean lines of accepted batches, as the later stages start from them.
CLEAN_CTE_SQL = f"{FEED_CTES_SQL}, clean AS (SELECT * FROM accepted WHERE NOT {DIRTY_SQL})"

INGEST_BATCHES_SQL = f"""WITH {FEED_CTES_SQL},
counts AS (
  SELECT batch_id, count(*) AS lines, count_if({DIRTY_SQL}) AS dirty FROM scan GROUP BY batch_id
)
SELECT h.batch_id,
       coalesce(c.lines, 0) AS total_rows,
       CASE WHEN len(h.missing_columns) = 0 THEN coalesce(c.lines, 0) - coalesce(c.dirty, 0) ELSE 0 END AS clean_rows,
       CASE WHEN len(h.missing_columns) = 0 THEN coalesce(c.dirty, 0) ELSE 0 END AS dirty_rows,
       CASE WHEN len(h.missing_columns) = 0 AND coalesce(c.lines, 0) > 0
            THEN 100.0 * c.dirty / c.lines END AS dirty_pct,
       coalesce(len(h.missing_columns) = 0 AND c.lines > 0 AND 100.0 * c.dirty / c.lines > 30, false) AS alert,
       h.missing_columns
FROM hdr h LEFT JOIN counts c ON h.batch_id = c.batch_id
"""

STREAM_DIRTY_RATE_SQL = f"""WITH {FEED_CTES_SQL},
h AS (
  SELECT date_trunc('hour', received_at) AS window_start, count(*) AS lines,
         count_if({DIRTY_SQL}) AS dirty_lines
  FROM norm GROUP BY 1
)
SELECT window_start, lines, dirty_lines, 100.0 * dirty_lines / lines AS dirty_pct,
       100.0 * dirty_lines / lines > 30 AS alert
FROM h
"""
