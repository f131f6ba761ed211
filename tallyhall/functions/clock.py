"""Date and time helpers for timezone-naive UTC timestamps, independent of the session time zone."""

import calendar
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod, when

WEEK = timedelta(days=7)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def timestamp_literal(dt: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ'{dt}'")


def start_of_week(dt: datetime) -> datetime:
    """Return the Monday 00:00 at or before `dt`."""
    return datetime.combine(dt.date() - timedelta(days=dt.weekday()), time.min)


def subtract_months(dt: datetime, months: int) -> datetime:
    """Subtract calendar months from `dt`, clamping the day to the end of the resulting month."""
    year, month = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    return dt.replace(
        year=year,
        month=month + 1,
        day=min(dt.day, calendar.monthrange(year, month + 1)[1]),
    )


def week_start(column: str) -> Column:
    """Truncate a timestamp column to Monday 00:00 of its week."""
    return expr(f"CAST(trunc(CAST({column} AS DATE), 'week') AS TIMESTAMP_NTZ)")


def epoch_micros(column: str) -> Column:
    return expr(f"({column} - {EPOCH}) DIV INTERVAL '0.000001' SECOND")


def time_bucket(column: str, seconds: int) -> Column:
    """Return the index of the `seconds`-wide bucket that contains a timestamp, counted from the Unix epoch."""
    micros = epoch_micros(column)
    bucket_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def epoch_seconds(column: str) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    return time_bucket(column, 1)


def seconds_until(now: datetime, column: str) -> Column:
    """Return whole seconds from a timestamp to `now`, truncated towards zero."""
    return (timestamp_literal(now) - col(column)).cast("bigint")


def days_before(origin: datetime, column: str) -> Column:
    """Return 0 for the 24 hours up to and including `origin`, 1 for the previous 24, etc. Later times are negative."""
    return time_bucket(
        f"{EPOCH} + (TIMESTAMP_NTZ'{origin}' - {column})", SECONDS_PER_DAY
    )


def from_epoch_micros(micros: Column) -> Column:
    return expr(EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def from_epoch_seconds(seconds: Column) -> Column:
    return expr(EPOCH) + expr("INTERVAL '1' SECOND") * seconds


def nearest_second(column: str) -> Column:
    """Round a timestamp to the nearest second, rounding half up."""
    return from_epoch_seconds(epoch_seconds(f"{column} + INTERVAL '0.5' SECOND"))


def digest_period(column: str, as_of: datetime) -> Column:
    """Return 'new' for timestamps after `as_of` minus one week, 'old' for the week before that, otherwise null."""
    timestamp = col(column)
    return when(timestamp > timestamp_literal(as_of - WEEK), "new").when(
        timestamp >= timestamp_literal(as_of - 2 * WEEK), "old"
    )
