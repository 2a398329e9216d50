"""Readers: the order feed, batch headers, order table and load log; raw CSV batches."""
from dabba.sources.feed import (
    accepted_lines,
    distinct_lines,
    raw_lines,
    latest_batch_id,
    latest_batch_scan,
    normalise_missing,
    scan_feed,
)
from dabba.sources.tables import (
    read_feed,
    read_headers,
    read_load_history,
    read_orders_table,
    table_path,
)

__all__ = [
    "accepted_lines",
    "distinct_lines",
    "raw_lines",
    "latest_batch_id",
    "latest_batch_scan",
    "normalise_missing",
    "scan_feed",
    "read_feed",
    "read_headers",
    "read_load_history",
    "read_orders_table",
    "table_path",
]
