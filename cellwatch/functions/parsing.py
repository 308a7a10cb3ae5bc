"""Strict parsing of text fields.

Text exports carry timestamps, ids and numbers as strings with padding, null
markers, locale commas and junk.  Each parser accepts one documented format
after trimming ASCII spaces and yields null for anything else, never an error,
so a bad field can never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, a space or "T", time, up to 6 fraction digits,
# an optional trailing "Z" (ignored).
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z?\z"
# Accepted id text: decimal digits only, leading zeros allowed.
DEVICE_ID_PATTERN = r"^[0-9]+\z"
# Accepted number text: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: str | Column) -> Column:
    return F.btrim(_col(c), F.lit(" "))


def parse_timestamp(text: str | Column) -> Column:
    """Parse ``YYYY-MM-DD[ T]HH:MM:SS[.ffffff][Z]`` into ``timestamp_ntz``.

    The value must name a real date and time (hour 0-23, minute and second
    0-59); any other text, including null markers, gives null.  One regular
    expression validates the shape; the fixed-width fields are then read by
    position, so the parse costs one match per value.
    """
    t = _trimmed(text)

    def field(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    fraction = F.translate(F.substring(t, 20, 8), "Z", "")
    seconds = F.concat(F.substring(t, 18, 2), fraction).try_cast("decimal(8,6)")
    valid_clock = (field(12, 2) <= 23) & (field(15, 2) <= 59) & (field(18, 2) <= 59)
    built = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), seconds)
    return F.when(t.rlike(TIMESTAMP_PATTERN) & valid_clock, built)


def cast_timestamp(text: str | Column) -> Column:
    """Text to ``timestamp_ntz`` with unparseable text as null (see :func:`parse_timestamp`)."""
    return parse_timestamp(text)


def parse_device_id(text: str | Column) -> Column:
    """Digits-only text to a bigint; null when not digits or out of range."""
    t = _trimmed(text)
    return F.when(t.rlike(DEVICE_ID_PATTERN), t.try_cast("bigint"))


def parse_decimal(text: str | Column) -> Column:
    """Signed decimal text, optionally with exponent, to a double; anything else null."""
    t = _trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
