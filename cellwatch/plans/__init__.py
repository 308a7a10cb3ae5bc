"""Domain queries over cleaned samples: brand rankings, daily views, dashboard tiles and typed text feeds."""

from cellwatch.plans.activity import device_daily_activity, samples_deduplicated
from cellwatch.plans.arrivals import delivered_since, first_arrivals, late_arrival_share, phone_retention
from cellwatch.plans.brands import brands_long_uptime, brands_low_battery
from cellwatch.plans.discharge import brand_discharge_rate
from cellwatch.plans.daily import (
    approx_daily_unique_devices,
    battery_by_charger_daily,
    battery_level_daily,
    battery_level_trend,
    charger_state_mix,
    landing_battery_by_charger_daily,
    level_and_uptime_by_state,
)
from cellwatch.plans.enriched import device_history, enrich_samples
from cellwatch.plans.landing import clean_landing_samples, feed_overlap_daily, parse_landing_timestamps, unified_samples
from cellwatch.plans.phones import clean_devices
from cellwatch.plans.sessions import charging_sessions
from cellwatch.plans.state_hours import state_hours_daily

__all__ = [
    "approx_daily_unique_devices",
    "battery_by_charger_daily",
    "battery_level_daily",
    "battery_level_trend",
    "brand_discharge_rate",
    "brands_long_uptime",
    "brands_low_battery",
    "charger_state_mix",
    "charging_sessions",
    "clean_devices",
    "clean_landing_samples",
    "delivered_since",
    "device_daily_activity",
    "device_history",
    "enrich_samples",
    "feed_overlap_daily",
    "first_arrivals",
    "landing_battery_by_charger_daily",
    "late_arrival_share",
    "level_and_uptime_by_state",
    "parse_landing_timestamps",
    "phone_retention",
    "samples_deduplicated",
    "state_hours_daily",
    "unified_samples",
]
