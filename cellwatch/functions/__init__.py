"""Column expressions: calendar parts, text parsing, unit conversion and rounding."""

from cellwatch.functions.calendar import date_parts, seconds_to_hours, to_calendar_date
from cellwatch.functions.numeric import (
    exact_mean_rounded,
    mean_rounded,
    round_metric,
)
from cellwatch.functions.parsing import cast_timestamp, parse_decimal, parse_device_id, parse_timestamp

__all__ = [
    "cast_timestamp",
    "date_parts",
    "exact_mean_rounded",
    "mean_rounded",
    "parse_decimal",
    "parse_device_id",
    "parse_timestamp",
    "round_metric",
    "seconds_to_hours",
    "to_calendar_date",
]
