"""Wall-clock time arithmetic that is independent of the session time zone."""

import calendar
from datetime import date, datetime, timedelta, tzinfo
from typing import TypeVar
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    floor,
    lit,
    unix_micros,
)

from firstsight.functions.quoting import time_literal

DateLike = TypeVar("DateLike", bound=date)

EPOCH = datetime(1970, 1, 1)
MINUTE = timedelta(minutes=1)
LATENESS_LIMIT = timedelta(days=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` would interpret the value in the Python process's time zone."""
    return expr(time_literal(value))


def subtract_months(value: DateLike, months: int = 1) -> DateLike:
    """Subtract calendar months, clamping the day to the end of a shorter month."""
    year, month_index = divmod(value.year * 12 + value.month - 1 - months, 12)
    days_in_month = calendar.monthrange(year, month_index + 1)[1]
    return value.replace(
        year=year, month=month_index + 1, day=min(value.day, days_in_month)
    )


def month_earlier(ts: Column) -> Column:
    """Subtract one calendar month from a column, with the same semantics as ``subtract_months``."""
    return ts - expr("INTERVAL 1 MONTH")


def event_day() -> Column:
    """Return a row's arrival date."""
    return col("ts").cast("date").alias("event_day")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(18, 6)")).cast("long")


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{int(duration.total_seconds())} seconds"


def slot_number(ts: Column, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the tumbling window that contains ``ts``."""
    return floor(
        seconds_between(timestamp_ntz_lit(EPOCH), ts) / duration.total_seconds()
    )


def slot_start(ts: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``ts``."""
    return timestamp_ntz_lit(EPOCH) + slot_number(ts, duration) * lit(duration)


def parse_timezone(name: str) -> tzinfo:
    """Parse a time zone from an IANA name such as ``Asia/Tashkent`` or a UTC offset such as ``+05:00``."""
    return (
        datetime.strptime(name, "%z").tzinfo
        if name.startswith(("+", "-"))
        else ZoneInfo(name)
    )


def with_time_index(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``event_day`` for partitioning and ``event_minute`` for file skipping within a partition.

    Spark uses Parquet statistics for integer columns but not for ``timestamp_ntz`` columns.
    """
    return df.withColumns(
        {
            "event_minute": slot_number(col(ts), MINUTE),
            "event_day": col(ts).cast("date"),
        }
    )


def is_within_lateness_limit(limit: timedelta = LATENESS_LIMIT) -> Column:
    """Check whether a row arrived less than ``limit`` after its event time. False if ``end_time`` is null."""
    return coalesce(col("end_time") > col("ts") - lit(limit), lit(False))


def to_local_time(instant: Column, zone: str) -> Column:
    """Convert an instant to wall-clock time in ``zone``."""
    utc_ts = timestamp_ntz_lit(EPOCH) + unix_micros(instant) * lit(
        timedelta(microseconds=1)
    )
    return convert_timezone(lit("UTC"), lit(zone), utc_ts)
