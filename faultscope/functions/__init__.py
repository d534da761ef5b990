"""Scalar column functions: log parsing, scrubbing and rounding rules."""

from faultscope.functions.parsing import (
    digits_only,
    epoch_micros_ntz,
    field,
    first_decimal,
    first_integer,
    is_blank,
    month_start,
    next_month,
    parse_log_timestamp,
    scrub_characters,
    split_fields,
    strip_final_cr,
    timestamp_from_micros,
    year_month,
)

__all__ = [
    "digits_only",
    "epoch_micros_ntz",
    "field",
    "first_decimal",
    "first_integer",
    "is_blank",
    "month_start",
    "next_month",
    "parse_log_timestamp",
    "scrub_characters",
    "split_fields",
    "strip_final_cr",
    "timestamp_from_micros",
    "year_month",
]
