"""Detection of previously unseen keys and the per-key aggregations it relies on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from firstsight.clock import Period, RunClock, filter_by_periods
from firstsight.operators.joins import null_safe_join, prefilter_by_keys

OCCURRENCE_SCHEMA = "first_occurrence timestamp_ntz, last_occurrence timestamp_ntz"


def min_ts_in_period(period: Period) -> Column:
    """Return a group's earliest ``ts`` in the period, or null if it has no rows in the period."""
    return F.min(when(period.holds(), col("ts")))


def max_ts_in_period(period: Period) -> Column:
    """Return a group's latest ``ts`` in the period, or null if it has no rows in the period."""
    return F.max(when(period.holds(), col("ts")))


def occurrences(
    events: DataFrame, keys: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per key with its ``first_occurrence`` and ``last_occurrence``."""
    return events.groupBy(*keys).agg(
        F.min("ts").alias("first_occurrence"),
        F.max("ts").alias("last_occurrence"),
        *agg_exprs,
    )


def merge_occurrences(
    summaries: DataFrame, keys: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Merge results of ``occurrences``. Duplicate summaries do not affect the timestamps."""
    return summaries.groupBy(*keys).agg(
        F.min("first_occurrence").alias("first_occurrence"),
        F.max("last_occurrence").alias("last_occurrence"),
        *agg_exprs,
    )


def summarize_key_presence(
    events: DataFrame,
    keys: Sequence[Column | str],
    baseline: Period,
    current: Period,
    *agg_exprs: Column
) -> DataFrame:
    """Return each key's earliest ``ts`` in the current period and its ``last_seen`` time in the baseline.

    Each value is null if the key is absent from that period. This needs one scan and one shuffle, and
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return (
        filter_by_periods(events, baseline, current)
        .groupBy(*keys)
        .agg(
            min_ts_in_period(current).alias("ts"),
            max_ts_in_period(baseline).alias("last_seen"),
            *agg_exprs,
        )
    )


def get_new_keys_today(
    events: DataFrame, keys: Sequence[Column | str], clock: RunClock, *agg_exprs: Column
) -> DataFrame:
    """Return the keys that occur today but not in the baseline, each with its earliest ``ts`` today."""
    presence = summarize_key_presence(
        events, keys, clock.baseline, clock.today, *agg_exprs
    )
    return presence.where(isnull("last_seen")).drop("last_seen")


def filter_unseen_keys(
    candidates: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Return the candidates whose key is not in the baseline.

    With few candidates, as in a five-minute run, the baseline is scanned but very little of it is shuffled.
    ``candidates`` is read more than once and should be materialized. Pass ``at_most``, an upper bound on its
    row count, to skip counting it.
    """
    baseline_keys = prefilter_by_keys(
        baseline.select(*keys), candidates, keys, at_most
    ).distinct()
    return null_safe_join(candidates, baseline_keys, keys, "left_anti")


def get_new_rows_today(
    events: DataFrame, keys: Sequence[str], clock: RunClock, *extra_cols: str
) -> DataFrame:
    """Return today's distinct rows of ``keys``, ``ts`` and ``extra_cols`` for keys that are not in the baseline."""
    today_rows = (
        filter_by_periods(events, clock.today)
        .select(*keys, "ts", *extra_cols)
        .distinct()
    )
    return null_safe_join(
        today_rows,
        filter_by_periods(events, clock.baseline).select(*keys).distinct(),
        keys,
        "left_anti",
    )
