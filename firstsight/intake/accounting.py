"""Row count reconciliation: which source rows a run reads, and why the rest are excluded."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    median,
    when,
    zeroifnull,
)

from firstsight.clock import DEFAULT_CLOCK, TICK, Period, RunClock, filter_by_periods
from firstsight.functions.times import event_day, timestamp_ntz_lit
from firstsight.operators.novelty import occurrences
from firstsight.plans.rulebook import Source, load_sources
from firstsight.plans.scans import SOURCE_KEY, scan_sources, list_sources
from firstsight.sources.feeds import ACCOUNT_ACTIONS, UNIT_CHANGES, union_feeds
from firstsight.sources.stores import FolderStore

ACCOUNT_CHANGE_COLUMNS = [
    "attacker_user_name",
    "target_user_name",
    "operation",
    "device_host",
]
ROW_STATUSES = ("filtered", "expired", "baseline", "gap", "future", "late", "recent")


def recent_groups_union(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Union both account change tables and aggregate the last five minutes, with first and last timestamps."""
    changes = union_feeds(FolderStore(spark, data_dir), ACCOUNT_ACTIONS, UNIT_CHANGES)
    return occurrences(
        filter_by_periods(changes, clock.recent),
        ["source_table", *ACCOUNT_CHANGE_COLUMNS],
    )


def source_row_funnel(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count the rows of each source's table by status (``ROW_STATUSES``) for a run. The counts sum to the total."""
    rulebook = load_sources(spark, data_dir)
    ts = col("ts")
    status_by_time = (
        when(ts < timestamp_ntz_lit(clock.baseline.start), "expired")
        .when(ts <= timestamp_ntz_lit(clock.baseline.end), "baseline")
        .when(ts < timestamp_ntz_lit(clock.recent.start), "gap")
        .when(ts > timestamp_ntz_lit(clock.run_time), "future")
        .when(clock.recent.holds(), "recent")
        .otherwise("late")
    )

    def classify_rows(source: Source) -> DataFrame:
        events = rulebook.store.table(source.feed.table, source.feed.database)
        status = when(source.feed.accepts(events.columns), status_by_time).otherwise(
            "filtered"
        )
        return events.select(status.alias("fate"))

    status_counts = [
        count_if(col("fate") == status).alias(f"{status}_rows")
        for status in ROW_STATUSES
    ]
    by_source = scan_sources(
        rulebook, rulebook.sources, classify_rows, "fate string"
    ).groupBy(SOURCE_KEY)
    counts = by_source.agg(count("*").alias("total_rows"), *status_counts)
    return (
        list_sources(rulebook)
        .select(SOURCE_KEY)
        .join(counts, SOURCE_KEY, "left")
        .fillna(0)
    )


def source_volume_check(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    weeks: int = 4,
    low_below: float = 0.5,
) -> DataFrame:
    """Compare each source's row count so far today with the median for the same hours and weekday in past weeks.

    A stalled source raises no anomalies, which is easily mistaken for a quiet day.
    """
    rulebook = load_sources(spark, data_dir)
    periods = [
        Period(run.midnight + TICK, run.run_time)
        for run in clock.series(weeks + 1, timedelta(weeks=1))
    ]

    def select_event_days(source: Source) -> DataFrame:
        return filter_by_periods(source.feed.rows(rulebook.store), *periods).select(
            event_day()
        )

    counts = (
        scan_sources(rulebook, rulebook.sources, select_event_days, "event_day date")
        .groupBy(*SOURCE_KEY, "event_day")
        .count()
    )
    expected_days = list_sources(rulebook).withColumn(
        "event_day", explode(lit([period.end.date() for period in periods]))
    )
    row_count = zeroifnull("count")
    is_today = col("event_day") == clock.day
    return (
        expected_days.join(counts, [*SOURCE_KEY, "event_day"], "left")
        .groupBy(SOURCE_KEY)
        .agg(
            F.max(when(is_today, row_count)).alias("today_rows"),
            median(when(~is_today, row_count)).alias("usual_rows"),
        )
        .withColumn("is_low", col("today_rows") < low_below * col("usual_rows"))
    )
