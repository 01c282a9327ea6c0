"""Convert epoch milliseconds to UTC dates and times, independent of the session time zone.

Arguments are column names or SQL expressions. Values outside the years 1 to 9999 return null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS


def epoch_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


FIRST_MS = epoch_ms(date.min)
LAST_MS = epoch_ms(date.max) + DAY_MS - 1

# Partition for timestamps before 1970 or from about 2100 on, which only come from faulty clocks.
OVERFLOW_WEEK = epoch_ms(date(2100, 1, 1)) // WEEK_MS


def is_valid_epoch_ms(ms: str) -> Column:
    """Check that the value is within the years 1 to 9999; pushes down to Parquet as a range."""
    return F.expr(f"({ms}) >= {FIRST_MS} AND ({ms}) <= {LAST_MS}")


def period_index(value: str, width: int) -> Column:
    """Return the index of the value's ``width``-sized period, using exact floor division."""
    return F.expr(f"({value}) div {width} - if(({value}) % {width} < 0, 1, 0)")


def week_partition(value: str, units_per_week: int = WEEK_MS) -> Column:
    """Return weeks since the epoch; null and out-of-range values map to ``OVERFLOW_WEEK``."""
    in_range = f"({value}) >= 0 AND ({value}) < {OVERFLOW_WEEK * units_per_week}"
    return F.expr(
        f"if({in_range}, ({value}) div {units_per_week}, {OVERFLOW_WEEK}) AS week_no"
    )


def timestamp_to_epoch_ms(timestamp: str) -> Column:
    """Convert a timestamp to epoch milliseconds; the inverse of ``start_time``."""
    return F.expr(
        f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {timestamp})"
    )


def timestamp_literal(ms: int) -> Column:
    """Build a TIMESTAMP_NTZ constant from epoch milliseconds, for use as a filter bound."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MILLISECOND * {ms}L"
    )


def elapsed_ms(start: str, end: str) -> Column:
    """Return ``end - start`` as a double, which avoids overflow and is exact for realistic times."""
    return F.expr(f"double({end}) - double({start})")


def truncate_to_seconds(ms: str) -> Column:
    """Convert milliseconds to seconds, truncating toward zero."""
    return F.expr(f"({ms}) div {SECOND_MS}")


def start_time(ms: str) -> Column:
    """Convert epoch milliseconds to TIMESTAMP_NTZ, truncating toward zero to whole seconds."""
    return F.when(
        is_valid_epoch_ms(ms), _epoch_seconds_to_timestamp(truncate_to_seconds(ms))
    )


def epoch_ms_to_date(ms: str) -> Column:
    return F.when(
        is_valid_epoch_ms(ms),
        F.date_from_unix_date(period_index(ms, DAY_MS).cast("int")),
    )


def epoch_ms_to_month(ms: str) -> Column:
    """Convert epoch milliseconds to the first day of the month."""
    return F.trunc(epoch_ms_to_date(ms), "month")


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week of a date or timestamp, from 0 (Sunday) to 6."""
    return F.dayofweek(timestamp) - 1


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. ``week`` is the ISO week, ``year`` the calendar year."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp),
    }


def _epoch_seconds_to_timestamp(seconds: Column) -> Column:
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 SECOND") * seconds
    )
