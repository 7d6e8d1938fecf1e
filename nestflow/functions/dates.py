"""Date and clock-time expressions.

Feed times are UTC instants.  ``utc_date`` takes the calendar date of an
instant in UTC whatever the session time zone, so daily grouping never
depends on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d) -> Column:
    """The UTC instant at 00:00 of date ``d``."""
    return F.timestamp_seconds(F.unix_date(_c(d)).cast("bigint") * F.lit(86_400))


def iso_date(text) -> Column:
    """Parse strict ``yyyy-MM-dd`` text to a date; anything else (or an impossible date) is NULL."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def iso_weekday(d) -> Column:
    """ISO day number of a date: 1 Monday .. 7 Sunday."""
    return ((F.dayofweek(_c(d)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def week_start(d) -> Column:
    """The Monday that starts the ISO week of date ``d``."""
    dc = _c(d)
    return F.date_sub(dc, iso_weekday(dc) - F.lit(1))


def hhmm_minutes(v) -> Column:
    """Minutes since midnight of a clock time written as an hhmm number (830.0 is 08:30)."""
    x = _c(v)
    return F.floor(x / F.lit(100)) * F.lit(60) + (x % F.lit(100))


def ts_literal(text: str) -> Column:
    """A timestamp literal read as UTC, independent of the session time zone."""
    return F.to_utc_timestamp(F.to_timestamp(F.lit(text)), F.current_timezone())
