"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    us = F.unix_micros(ts)
    days = (us - F.pmod(us, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_micros(text: str) -> int:
    """Microseconds since 1970 of ``YYYY-MM-DD[ HH:MM:SS]`` read as UTC."""
    t = dt.datetime.fromisoformat(text)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``YYYY-MM-DD[ HH:MM:SS]`` read as UTC."""
    return F.timestamp_micros(F.lit(utc_micros(text)))
