"""Column expressions: parsing, calendar buckets, text and JSON records.

Every helper returns a built-in Spark ``Column`` so it stays inside whole-stage
code generation; none of them calls Python per row.
"""

from liftlog.functions.calendar import month_start, week_start
from liftlog.functions.cleaning import (
    nan_to_null,
    null_if_token,
    parse_double_strict,
    parse_timestamp_strict,
    strip_unicode_space,
    whole_number_from_text,
)
from liftlog.functions.records import records_json, stringify_dates

__all__ = [
    "month_start",
    "nan_to_null",
    "null_if_token",
    "parse_double_strict",
    "parse_timestamp_strict",
    "records_json",
    "stringify_dates",
    "strip_unicode_space",
    "week_start",
    "whole_number_from_text",
]
