"""DuckDB SQL stating what the feed scans return, over views named after the tables.

The CTE texts are shared by the SQL of later stages, which start from the same lines.
"""

from __future__ import annotations

from dabba.schema import NULL_TOKENS, NUMERIC_ORDER_COLUMNS, ORDER_COLUMNS

TOKENS_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"
REQUIRED_SQL = "[" + ", ".join(f"'{c}'" for c in ORDER_COLUMNS) + "]"


def _typed(col: str, header: str | None) -> str:
    present = f"({header} IS NULL OR list_contains({header}, '{col}'))" if header else "TRUE"
    ok = f"NOT isnan(f.{col})" if col in NUMERIC_ORDER_COLUMNS else f"f.{col} NOT IN {TOKENS_SQL}"
    return f"CASE WHEN {present} AND {ok} THEN f.{col} END AS {col}"


_TYPED_WITH_HEADER = ",\n    ".join(_typed(c, "h.header") for c in ORDER_COLUMNS)
_TYPED_NO_HEADER = ",\n    ".join(_typed(c, None) for c in ORDER_COLUMNS)

# hdr: header decisions; scan: typed distinct lines; accepted: lines of accepted batches;
# norm: distinct lines with missing-value tokens as null, ignoring headers.
FEED_CTES_SQL = f"""
hdr AS (
  SELECT batch_id, header, received_at AS header_received_at,
         list_filter({REQUIRED_SQL}, lambda x: NOT list_contains(header, x)) AS missing_columns
  FROM feed_headers
),
scan AS (
  SELECT DISTINCT f.batch_id, f.line_no,
    {_TYPED_WITH_HEADER},
    f.received_at
  FROM order_feed f LEFT JOIN hdr h ON f.batch_id = h.batch_id
),
accepted AS (
  SELECT s.* FROM scan s JOIN hdr h ON s.batch_id = h.batch_id WHERE len(h.missing_columns) = 0
),
norm AS (
  SELECT DISTINCT f.batch_id, f.line_no,
    {_TYPED_NO_HEADER},
    f.received_at
  FROM order_feed f
),
raw AS (SELECT DISTINCT * FROM order_feed)
"""

SCAN_FEED_SQL = f"WITH {FEED_CTES_SQL} SELECT * FROM scan"

LATEST_BATCH_SCAN_SQL = f"""WITH {FEED_CTES_SQL}
SELECT * FROM scan WHERE batch_id = (SELECT max(batch_id) FROM feed_headers)
"""
