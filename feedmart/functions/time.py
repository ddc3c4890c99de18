"""Date and time column functions for zone-free timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_timestamp(text: Column) -> Column:
    """Parse a local time such as '2024-01-05 7:03' (hour may be unpadded) to a minute-precision TIMESTAMP_NTZ.

    NULL when the text is not a time.
    """
    ts = text.try_cast("timestamp_ntz")
    return F.date_format(ts, "yyyy-MM-dd HH:mm").try_cast("timestamp_ntz")


def cast_date(value: Column) -> Column:
    """A timestamp or ISO text as a DATE; NULL when it is not one."""
    return value.try_cast("date")


def days_before(day: Column, days: int | Column) -> Column:
    """``day`` minus ``days`` days."""
    return F.date_sub(day, days)


def midnight(day: Column) -> Column:
    """Midnight of a DATE as TIMESTAMP_NTZ."""
    return day.cast("timestamp_ntz")


def load_time(at: dt.datetime | None = None) -> Column:
    """The time of a load, in UTC and without a zone: ``at``, or now."""
    return F.lit(at or dt.datetime.now(dt.UTC).replace(tzinfo=None)).cast("timestamp_ntz")
