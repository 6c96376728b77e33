"""Time zone helpers. Events are recorded in UTC and reported in Indian Standard Time (IST).

All expressions use ``timestamp_ntz`` arithmetic, so they are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, make_dt_interval

IST_OFFSET = timedelta(hours=5, minutes=30)


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive input is assumed to be in UTC."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a UTC ``timestamp_ntz`` literal, comparable with the stored timestamps."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def local_time(utc_timestamp: Column) -> Column:
    """Convert a UTC timestamp to local time."""
    return utc_timestamp + lit(IST_OFFSET)


def local_date(utc_timestamp: Column) -> Column:
    """Return the local date of a UTC timestamp. The date rolls over at 18:30 UTC."""
    return local_time(utc_timestamp).cast("date")


def local_hour(utc_timestamp: Column) -> Column:
    """Truncate to the local hour, avoiding ``date_trunc`` because it uses the session time zone."""
    midnight = local_date(utc_timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(local_time(utc_timestamp)))


def start_of_local_day(day: Column | date) -> Column:
    """Return the UTC timestamp at which a local day begins."""
    return lit(day).cast("timestamp_ntz") - lit(IST_OFFSET)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")
