"""Small feed, header and table rows built by the tests.

All names, phones, addresses and restaurants here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from dabba.schema import FEED_SCHEMA, HEADERS_SCHEMA, ORDER_COLUMNS, TABLE_SCHEMA

BASE_TIME = dt.datetime(2024, 3, 1, 12, 0, 0)


def line(batch_id="b1", line_no=1, **over):
    """One valid feed line; keyword arguments replace fields."""
    row = {
        "batch_id": batch_id,
        "line_no": line_no,
        "order_id": f"ORD{line_no:010d}",
        "customer_name": "Asha Verma",
        "phone": "9000000001",
        "address": "12, Lake Road, Pune",
        "restaurant_name": "Spice Route",
        "food_item": "paneer tikka",
        "price": 250.0,
        "order_status": "completed",
        "order_timestamp": "2024-03-01 11:30:00",
        "rating": 4.0,
        "received_at": BASE_TIME,
    }
    row.update(over)
    return tuple(row[f.name] for f in FEED_SCHEMA.fields)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def headers(spark, batches, header=ORDER_COLUMNS, received=None):
    """One header row per batch id; ``header`` may be a dict of batch -> columns."""
    rows = []
    for i, b in enumerate(batches):
        cols = header[b] if isinstance(header, dict) else header
        at = (received or {}).get(b, BASE_TIME + dt.timedelta(hours=i + 1))
        rows.append((b, f"orders_{b}.csv", at, list(cols)))
    return spark.createDataFrame(rows, HEADERS_SCHEMA)


def table_row(order_id="ORD0000000001", **over):
    row = {
        "order_id": order_id,
        "customer_name": "Asha ***",
        "phone": "5d1ce093d11f0937",
        "restaurant_name": "Spice Route",
        "food_item": "Paneer Tikka",
        "price": 250.0,
        "order_status": "completed",
        "order_timestamp": dt.datetime(2023, 12, 1, 19, 0),
        "order_hour": 19,
        "order_date": dt.date(2023, 12, 1),
        "is_weekend": 0,
        "price_bucket": "mid",
        "rating": 4.0,
        "city": "Pune",
        "loaded_at": dt.datetime(2023, 12, 2, 1, 0),
    }
    row.update(over)
    return tuple(row[f.name] for f in TABLE_SCHEMA.fields)


def table(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMA)
