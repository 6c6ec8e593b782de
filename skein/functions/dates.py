"""Calendar features from timestamps, independent of the session time zone.

Every value is derived from whole UTC epoch seconds, so the session time zone never changes
the result: the hour is seconds-of-day arithmetic, and month and weekday come from a DATE
built from the UTC day number (dates carry no zone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column, without_zone: bool = False) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, rounded down, as a long.

    ``without_zone`` marks a TIMESTAMP_NTZ column, whose wall-clock value is read as UTC.
    """
    if without_zone:
        day = F.unix_date(F.to_date(ts)).cast("long")
        seconds_of_day = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))).cast("long")
        return day * SECONDS_PER_DAY + seconds_of_day
    return F.unix_seconds(ts).cast("long")


def utc_date(seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """Hour 0-23 in UTC."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("long")


def utc_month(seconds: Column) -> Column:
    """Month 1-12 in UTC."""
    return F.month(utc_date(seconds)).cast("long")


def utc_weekday(seconds: Column) -> Column:
    """Weekday 1-7 in UTC, Sunday being 1 and Saturday 7."""
    return F.dayofweek(utc_date(seconds)).cast("long")


def is_without_zone(df: DataFrame, name: str) -> bool:
    """True when the column is a TIMESTAMP_NTZ."""
    return isinstance(df.schema[name].dataType, T.TimestampNTZType)


def seconds_of(df: DataFrame, name: str) -> Column:
    """Epoch seconds of a timestamp column of either timestamp type, or of a long column."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return F.col(name).cast("long")
    return epoch_seconds(F.col(name), isinstance(data_type, T.TimestampNTZType))


def date_parts(df: DataFrame, name: str, prefix: str) -> dict[str, Column]:
    """``{prefix}_month``, ``{prefix}_hour`` and ``{prefix}_day`` (weekday) of a timestamp column."""
    seconds = seconds_of(df, name)
    return {
        f"{prefix}_month": utc_month(seconds),
        f"{prefix}_hour": utc_hour(seconds),
        f"{prefix}_day": utc_weekday(seconds),
    }
