"""UTC date and time expressions. They use epoch time, so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of periods of ``period_micros`` microseconds since the epoch, rounded down."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return date_sub(utc_day(timestamp), weekday(utc_day(timestamp)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(period_number(timestamp, HOUR) * HOUR)
