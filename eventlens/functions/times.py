"""Epoch time conversions. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from eventlens.functions.numbers import floor_divide, to_integer

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_SECOND = 1_000_000

# The last second of 2099. Larger values in a feed are usually epoch milliseconds.
MAX_VALID_EPOCH_S = 4_102_444_799

# Access log timestamp format, dd/MM/yyyy:HH:mm:ss, for the years 1970 to 2099.
_LOG_TIME_PATTERN = (
    r"\A\d\d/\d\d/(?:19[7-9]|20\d)\d:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_epoch(text: Column) -> Column:
    """Parse integer epoch seconds, returning null if invalid or outside 1970-2099."""
    epoch_s = to_integer(text)
    return F.when(epoch_s.between(0, MAX_VALID_EPOCH_S), epoch_s)


def parse_log_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` to epoch seconds, or null if invalid or outside 1970-2099."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    epoch_day = F.unix_date(iso_date.try_cast("date")).cast("bigint")
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    return F.when(
        text.rlike(_LOG_TIME_PATTERN),
        epoch_day * DAY_S + hour * HOUR_S + minute * MINUTE_S + second,
    )


def epoch_micros(df: DataFrame, column: str) -> Column:
    """Convert a timestamp column to epoch microseconds, treating ``TIMESTAMP_NTZ`` as UTC."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        elapsed_s = (F.col(column) - F.expr(_EPOCH)).cast("decimal(20, 6)")
        return (elapsed_s * MICROS_PER_SECOND).cast("bigint")
    return F.unix_micros(column)


def epoch_seconds(df: DataFrame, column: str) -> Column:
    """Floor a timestamp column to epoch seconds. Integers are assumed to be epoch seconds."""
    if isinstance(df.schema[column].dataType, IntegralType):
        return F.col(column).cast("bigint")
    return floor_divide(epoch_micros(df, column), MICROS_PER_SECOND)


def utc_date(epoch_s: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_divide(epoch_s, DAY_S).cast("int"))


def utc_hour(epoch_s: Column) -> Column:
    """Extract the UTC hour of day (0-23) from epoch seconds."""
    return F.pmod(floor_divide(epoch_s, HOUR_S), F.lit(24))


def format_utc(epoch_s: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.timestamp_add("SECOND", epoch_s, F.expr(_EPOCH)).cast("string")
