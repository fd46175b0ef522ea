"""UTC date and time expressions, computed from epoch offsets to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_DATE_AND_TIME = r"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d"
# 1970-01-01 was a Thursday, three days into a week that starts on Monday.
_EPOCH_HOUR_OF_WEEK = 3 * HOURS_PER_DAY


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z``, ``+HH:MM`` or ``-HH:MM``. Return null for any other input.

    Timestamps without an offset are rejected because they are ambiguous when daylight saving time ends.
    """
    return when(
        text.rlike(rf"\A{_DATE_AND_TIME}(?:Z|[+-]\d\d:\d\d)\z"),
        text.try_cast("timestamp"),
    )


def parse_utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with optional fractional seconds and no offset as UTC. Return null otherwise."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(text.rlike(rf"\A{_DATE_AND_TIME}(?:\.\d+)?\z"), timestamp)


def format_utc(timestamp: Column, separator: str = "T") -> Column:
    """Format a timestamp in UTC with microsecond precision and no offset."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    time_of_day = format_string(
        "%02d:%02d:%02d.%06d",
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
        pmod(unix_micros(timestamp), lit(1_000_000)),
    )
    return concat(utc_date(timestamp).cast("string"), lit(separator), time_of_day)


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since 1970-01-01 UTC."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(hour: Column) -> Column:
    return timestamp_seconds(hour * SECONDS_PER_HOUR)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_epoch_hour(epoch_hour(timestamp))


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def utc_month_key(timestamp: Column) -> Column:
    """Return the UTC year and month as a YYYYMM integer, such as 202306."""
    date = utc_date(timestamp)
    return year(date) * 100 + month(date)


def utc_date_key(timestamp: Column) -> Column:
    """Return the UTC date as a YYYYMMDD integer, such as 20230615."""
    return utc_month_key(timestamp) * 100 + dayofmonth(utc_date(timestamp))


def next_epoch_hour_at(after: Column, weekday: Column, hour: Column) -> Column:
    """Return the first epoch hour strictly after a timestamp that falls on the given weekday (Monday = 0) and hour.

    The result is null if the weekday or hour is out of range.
    """
    earliest_hour = epoch_hour(after) + 1
    hours_ahead = pmod(
        weekday * HOURS_PER_DAY + hour - earliest_hour - _EPOCH_HOUR_OF_WEEK,
        lit(HOURS_PER_WEEK),
    )
    return when(
        weekday.between(0, 6) & hour.between(0, 23), earliest_hour + hours_ahead
    )
