"""Column helpers: pure expressions that stay inside the JVM and whole-stage codegen."""

from dabba.functions.bands import price_bucket
from dabba.functions.money import (
    round_half_away,
    rounded_mean,
    rounded_pct,
    units,
    units_to_double,
)
from dabba.functions.privacy import city_of, mask_name, phone_token
from dabba.functions.text import lower_status, strip, title_case, standard_name
from dabba.functions.timefeat import is_weekend, order_date, order_hour, parse_order_time

__all__ = [
    "price_bucket",
    "round_half_away",
    "rounded_mean",
    "rounded_pct",
    "units",
    "units_to_double",
    "city_of",
    "mask_name",
    "phone_token",
    "lower_status",
    "strip",
    "title_case",
    "standard_name",
    "is_weekend",
    "order_date",
    "order_hour",
    "parse_order_time",
]
