"""Calendar expressions in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def utc_bucket(timestamp: Column | str, unit: str) -> Column:
    """Start of the UTC minute, hour or day that holds the timestamp."""
    width = SECONDS[unit]
    return F.timestamp_seconds((F.floor(F.unix_seconds(timestamp) / width) * width).cast("long"))


def utc_day(timestamp: Column | str) -> Column:
    """UTC calendar date of the timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS["day"]).cast("int"))
