"""UTC calendar arithmetic on epoch microseconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    format_string,
    get,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

from framelytics.functions.numbers import as_column, integer_divide

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC, defaulting to the current time. Naive datetimes are assumed to be UTC."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def wall_clock_timestamp() -> Column:
    """Return the time at which each row is evaluated, unlike ``current_timestamp``, which is constant per query."""
    return expr("timestamp(reflect('java.time.Instant', 'now'))")


def timestamp_literal(dt: datetime) -> Column:
    return lit(as_utc(dt))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def in_period(
    timestamp: Column | str, start: datetime, end: datetime | None = None
) -> Column:
    """Return whether ``timestamp`` is between ``start`` (inclusive) and the optional ``end`` (exclusive)."""
    at_or_after_start = as_column(timestamp) >= timestamp_literal(start)
    return (
        at_or_after_start
        if end is None
        else at_or_after_start & (as_column(timestamp) < timestamp_literal(end))
    )


def micros_into_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the microseconds since the last multiple of ``interval``."""
    return pmod(unix_micros(timestamp), lit(to_micros(interval)))


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the bucket index: the number of whole intervals between the epoch and ``timestamp``."""
    return integer_divide(
        unix_micros(timestamp) - micros_into_bucket(timestamp, interval),
        to_micros(interval),
    )


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) - micros_into_bucket(timestamp, HOUR)
    )


def hour_of_day(timestamp: Column | str) -> Column:
    return integer_divide(micros_into_bucket(timestamp, DAY), to_micros(HOUR)).cast(
        "int"
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. '2025-03-17 16:00:00'."""
    seconds = integer_divide(micros_into_bucket(timestamp, DAY), 1_000_000)
    time_parts = (
        integer_divide(seconds, 3600),
        integer_divide(seconds, 60) % 60,
        seconds % 60,
    )
    return format_string(
        "%s %02d:%02d:%02d", utc_date(timestamp).cast("string"), *time_parts
    )


def weekday_name(date: Column | str) -> Column:
    """Return the full English name of a date's weekday."""
    names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    return get(lit(names), weekday(date))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6
