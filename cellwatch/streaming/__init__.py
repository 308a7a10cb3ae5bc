"""Structured Streaming versions of the cleaning job and the two daily aggregates."""

from cellwatch.streaming.clean import stream_clean_samples
from cellwatch.streaming.daily import (
    read_charger_daily_state,
    read_level_daily_state,
    stream_battery_by_charger_daily,
    stream_battery_level_daily,
)
from cellwatch.streaming.source import raw_sample_stream

__all__ = [
    "raw_sample_stream",
    "read_charger_daily_state",
    "read_level_daily_state",
    "stream_battery_by_charger_daily",
    "stream_battery_level_daily",
    "stream_clean_samples",
]
