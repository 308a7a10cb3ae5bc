"""Calendar parts of the stored clock.

Sample times are ``timestamp_ntz``: the phone's wall clock with no zone.  Their
date and hour are taken as stored, so neither the row's ``timezone`` column nor
the session time zone changes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_calendar_date(ts: str | Column = "timestamp") -> Column:
    """The calendar date of a timestamp, as stored."""
    return F.to_date(_col(ts))


def date_parts(ts: str | Column = "timestamp") -> dict[str, Column]:
    """``year``, ``month`` (1-12) and ``hour`` (0-23) of a timestamp, as stored."""
    c = _col(ts)
    return {"year": F.year(c), "month": F.month(c), "hour": F.hour(c)}


def seconds_to_hours(seconds: str | Column = "up_time") -> Column:
    """Seconds as fractional hours (a double); null stays null."""
    return _col(seconds).cast("double") / F.lit(3600.0)


def clock_micros(column: str) -> Column:
    """Microseconds since 1970 of a stored clock, the same in every session time zone."""
    ts = F.col(column)
    utc = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))
    return F.unix_micros(utc)
