"""Column-level building blocks: date parsing, calendar fields, product search."""

from shopscope.functions.dates import (
    WEEKDAY_NAMES,
    day_name,
    day_no,
    month_start,
    parse_invoice_time,
    whole_days_between,
)
from shopscope.functions.search import (
    case_insensitive_match,
    invalid_patterns,
    normalize_search,
)

__all__ = [
    "WEEKDAY_NAMES",
    "case_insensitive_match",
    "day_name",
    "day_no",
    "invalid_patterns",
    "month_start",
    "normalize_search",
    "parse_invoice_time",
    "whole_days_between",
]
