"""Conversions for UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    minute,
    second,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
    when,
)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    valid_seconds = when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    return timestamp_add("SECOND", valid_seconds, epoch)


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to whole epoch seconds, rounding down even before 1970."""
    days = unix_date(to_date(timestamp)).cast("bigint")
    return ((days * 24 + hour(timestamp)) * 60 + minute(timestamp)) * 60 + second(
        timestamp
    )


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Return the start date of the timestamp's day, week (from Monday), month, quarter or year."""
    day = to_date(timestamp)
    return day if grain == "day" else trunc(day, grain)
