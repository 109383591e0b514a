"""Novelty detection for all days of history at once, comparing each day with its own trailing month.

A day's baseline runs from one calendar month before its starting midnight through that midnight. It therefore covers
all earlier days of the same calendar month, so a key can only be new on its first active day in a month. History is
aggregated to one row per key and month, and each row is compared with the key's previous row. This avoids joining
days to their baselines and limits each window partition to twelve rows per year, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    date_add,
    dayofmonth,
    explode,
    lag,
    lit,
    sequence,
    trunc,
    when,
)

from firstsight.functions.keys import prepend_key_hash
from firstsight.functions.times import event_day, is_within_lateness_limit
from firstsight.operators.joins import prefilter_by_keys, with_match_flag
from firstsight.scratch import materialize


def aggregate_key_months(
    events: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate ``first_arrival``, ``last_arrival`` and ``first_timely`` per key and calendar month.

    ``event_day`` is the date of the first arrival. ``timely`` is true if the key had an on-time row on that date.
    """
    key_months = events.groupBy(*keys, trunc(event_day(), "month").alias("month")).agg(
        F.min("ts").alias("first_arrival"),
        F.max("ts").alias("last_arrival"),
        F.min(when(is_within_lateness_limit(), col("ts"))).alias("first_timely"),
        *agg_exprs,
    )
    first_day = col("first_arrival").cast("date")
    is_on_time = col("first_timely").cast("date").eqNullSafe(first_day)
    return key_months.withColumns({"event_day": first_day, "timely": is_on_time})


def is_in_daily_baseline(keys: Sequence[str], until: str = "last_arrival") -> Column:
    """Return whether a row's key appears in the baseline of its ``event_day``.

    Each row summarizes the key's arrivals from ``first_arrival``, which falls on that day, to the ``until`` column.
    """
    previous_day = (
        lag(until)
        .over(Window.partitionBy(prepend_key_hash(keys)).orderBy("event_day"))
        .cast("date")
    )
    seen_in_trailing_month = coalesce(
        previous_day >= add_months("event_day", -1), lit(False)
    )
    return seen_in_trailing_month | (
        col("first_arrival") == col("event_day").cast("timestamp_ntz")
    )


def get_monthly_first_days(
    events: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return ``aggregate_key_months`` with a ``known`` flag for keys in the baseline of ``event_day``."""
    return aggregate_key_months(events, keys, *agg_exprs).withColumn(
        "known", is_in_daily_baseline(keys)
    )


def get_new_key_days(
    events: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return each key and ``event_day`` on which the key occurs but is absent from that day's baseline."""
    return get_monthly_first_days(events, keys, *agg_exprs).where(~col("known"))


def get_active_key_days(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and active ``event_day``, with the ``known`` and ``timely`` flags.

    ``first_arrival`` is the key's first arrival in the month. Days are packed into a bitmask during the shuffles.
    """
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth(event_day()))
    key_months = get_monthly_first_days(
        events,
        keys,
        bit_or(day_bit).alias("active_days"),
        bit_or(when(is_within_lateness_limit(), day_bit).otherwise(0)).alias(
            "timely_days"
        ),
    )
    key_days = key_months.withColumn("day", explode(sequence(lit(1), lit(31))))
    return key_days.where(bit_get("active_days", "day") == 1).select(
        *keys,
        "first_arrival",
        date_add("month", col("day") - 1).alias("event_day"),
        (col("known") | (col("day") > dayofmonth("event_day"))).alias("known"),
        (bit_get("timely_days", "day") == 1).alias("timely"),
    )


def with_is_new(df: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_new``, which is true if the row's key is absent from the baseline of its ``event_day``.

    ``df`` is a subset of ``events``. When it is small, only the history of its own keys is shuffled.
    """
    df = materialize(df, "selected-events")
    new_key_days = get_new_key_days(prefilter_by_keys(events, df, keys), keys)
    return with_match_flag(df, new_key_days, [*keys, "event_day"], "is_new")


def with_has_baseline(df: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``has_baseline``, which is true if any ``ts`` in ``arrivals`` is in the baseline of the row's ``event_day``.

    The broadcast side has one row per calendar day.
    """
    daily_arrivals = arrivals.groupBy(event_day()).agg(
        F.min("ts").alias("first_arrival")
    )
    baseline_flags = daily_arrivals.select(
        "event_day", is_in_daily_baseline([], until="event_day").alias("has_baseline")
    )
    return df.join(broadcast(baseline_flags), "event_day")
