"""Column expressions used across the operators and reports."""

from starmart.functions.columns import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    date_from_parts,
    flag_in,
    hundredths_percent,
    is_double_literal,
    is_int_literal,
    month_name,
    month_number,
    parse_timestamp,
    percent,
    replace_if_contains,
    strict_double,
    strict_int,
    timestamp_from_parts,
    token_at,
)

__all__ = [
    "MONTH_NAMES",
    "WEEKDAY_NAMES",
    "date_from_parts",
    "flag_in",
    "hundredths_percent",
    "is_double_literal",
    "is_int_literal",
    "month_name",
    "month_number",
    "parse_timestamp",
    "percent",
    "replace_if_contains",
    "strict_double",
    "strict_int",
    "timestamp_from_parts",
    "token_at",
]
