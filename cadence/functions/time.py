"""Time helpers that do not depend on the session time zone.

Event times compare to the microsecond. Dates and text renderings are in UTC
whatever ``spark.sql.session.timeZone`` says, so results are the same on every
cluster.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "us": 1,
    "microsecond": 1,
    "ms": 1_000,
    "millisecond": 1_000,
    "s": 1_000_000,
    "second": 1_000_000,
    "m": 60_000_000,
    "min": 60_000_000,
    "minute": 60_000_000,
    "h": 3_600_000_000,
    "hour": 3_600_000_000,
    "d": 86_400_000_000,
    "day": 86_400_000_000,
}


def duration_us(value: str | int | float | dt.timedelta) -> int:
    """Parse a duration into whole microseconds.

    Accepts a ``timedelta``, a number of seconds, or text such as
    ``"10 seconds"``, ``"2 minutes"``, ``"500 ms"`` or ``"1 hour"``.
    """
    if isinstance(value, dt.timedelta):
        return (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    m = re.fullmatch(r"\s*(-?\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", value)
    if not m:
        raise ValueError(f"cannot parse duration {value!r}")
    unit = m.group(2).lower()
    if unit not in _UNITS_US and unit.endswith("s"):
        unit = unit[:-1]
    if unit not in _UNITS_US:
        raise ValueError(f"unknown duration unit in {value!r}")
    return int(round(float(m.group(1)) * _UNITS_US[unit]))


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def time_bucket(ts: str | Column, width: str | int | dt.timedelta) -> Column:
    """Bucket number of a TIMESTAMP: floor(epoch microseconds / width)."""
    w = duration_us(width)
    if w <= 0:
        raise ValueError("bucket width must be positive")
    return F.floor(micros(ts) / F.lit(w)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: str | Column) -> Column:
    """An instant as UTC date and time to the second, such as ``2024-03-01T10:00:01``.

    The time is counted from the epoch without a zone, so clock changes in the
    session's zone don't matter.
    """
    seconds = F.floor(micros(ts) / F.lit(1_000_000))
    days = F.floor(seconds / F.lit(86_400))
    since = F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), (seconds - days * 86_400).cast("decimal(18,6)"))
    return F.translate((F.lit("1970-01-01").cast("timestamp_ntz") + since).cast("string"), " ", "T")


def parse_utc_datetime(text: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse local date-time text as a UTC instant, whatever the session zone.

    NULL when the text does not match the pattern.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(f"{pattern} xx"))
