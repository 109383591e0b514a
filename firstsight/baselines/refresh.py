"""Keep a stored baseline current with either a full nightly rebuild or an incremental daily update."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    when,
    zeroifnull,
)

from firstsight.baselines.month_tables import FolderMonthlyBaselineTable
from firstsight.clock import Period, RunClock, filter_by_periods
from firstsight.functions.frames import union_by_name, build_string_schema
from firstsight.functions.keys import any_of
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.operators.novelty import (
    OCCURRENCE_SCHEMA,
    merge_occurrences,
    occurrences,
)
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import VersionedTable
from firstsight.sources.feeds import (
    ACCOUNT_ADDRESS,
    ACCOUNT_HOST,
    VPN_ATTEMPTS,
    WINDOWS_EVENTS,
)

ONE_DAY = timedelta(days=1)
DEFAULT_LAST_BUILD_CLOCK = RunClock(datetime(2025, 3, 29, 2, 0))
DEFAULT_ROLL_FORWARD_CLOCK = RunClock(datetime(2025, 3, 27, 12, 0))


def refresh_baseline(
    table: FolderMonthlyBaselineTable,
    events: DataFrame,
    keys: Sequence[str],
    clock: RunClock,
) -> DataFrame:
    """Append a new build, then remove the expired ones. Returns a one-row summary of the changes."""
    table.add(
        occurrences(filter_by_periods(events, clock.baseline), keys), clock.run_time
    )
    builds = table.builds()
    before_expiry = table.read()
    table.expire(clock.run_time)

    def in_builds(build_times: Sequence[datetime]) -> Column:
        return any_of(
            col("built_at") == timestamp_ntz_lit(built_at) for built_at in build_times
        )

    previous = [built_at for built_at in builds if built_at < clock.run_time][-1:]
    key_stats = before_expiry.groupBy(*keys).agg(
        bool_or(in_builds([clock.run_time])).alias("in_new"),
        bool_or(in_builds(previous)).alias("in_previous"),
        count("*").alias("copies"),
        count_if(in_builds(table.builds())).alias("copies_kept"),
    )
    return key_stats.select(
        timestamp_ntz_lit(clock.run_time).alias("built_at"),
        timestamp_ntz_lit(clock.baseline.start).alias("window_start"),
        count_if("in_new").alias("rows_added"),
        zeroifnull(F.sum("copies") - F.sum("copies_kept")).alias("rows_removed"),
        zeroifnull(F.sum("copies_kept")).alias("rows_stored"),
        count_if(col("in_new") & ~col("in_previous")).alias("pairs_gained"),
        count_if(col("in_previous") & ~col("in_new")).alias("pairs_lost"),
    )


def baseline_refresh_retention(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_LAST_BUILD_CLOCK,
    output: str | None = None,
    nights: int = 4,
) -> DataFrame:
    """Rebuild the VPN baseline on successive nights with one-day retention. Returns one summary row per build."""
    attempts = VPN_ATTEMPTS.read(spark, data_dir)
    schema = f"{build_string_schema(ACCOUNT_ADDRESS)}, {OCCURRENCE_SCHEMA}, built_at timestamp_ntz"
    table = FolderMonthlyBaselineTable(
        spark, output or make_scratch_path(spark, "remote-month"), schema
    )
    return union_by_name(
        [
            refresh_baseline(table, attempts, ACCOUNT_ADDRESS, run_clock)
            for run_clock in clock.series(nights, ONE_DAY)
        ]
    )


def roll_forward(
    table: VersionedTable, events: DataFrame, keys: Sequence[str], clock: RunClock
) -> DataFrame:
    """Upsert yesterday's keys into a stored baseline and delete keys that have aged out of the baseline window.

    Returns every key stored before or after the update with its ``outcome``. Reapplying a day is idempotent.
    """
    updates = occurrences(
        filter_by_periods(events, Period(clock.midnight - ONE_DAY, clock.midnight)),
        keys,
    )
    stored = table.read().withColumn("stored_last", col("last_occurrence"))
    merged = merge_occurrences(
        union_by_name([stored, updates]),
        keys,
        F.max("stored_last").alias("stored_last"),
    )
    outcome = (
        when(
            col("last_occurrence") < timestamp_ntz_lit(clock.baseline.start), "expired"
        )
        .when(isnull("stored_last"), "inserted")
        .when(col("last_occurrence") > col("stored_last"), "updated")
        .otherwise("unchanged")
    )
    changes = materialize(
        merged.withColumn("outcome", outcome).drop("stored_last"), "baseline-changes"
    )
    table.replace(changes.where(col("outcome") != "expired").drop("outcome"))
    return changes


def baseline_roll_forward(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_ROLL_FORWARD_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Roll the logon baseline forward to ``clock``, first building the previous day's baseline if none exists."""
    logons = WINDOWS_EVENTS.read(spark, data_dir)
    table = VersionedTable(spark, output or make_scratch_path(spark, "logon-baseline"))
    if not table.exists():
        table.replace(
            occurrences(
                filter_by_periods(logons, clock.earlier(ONE_DAY).baseline), ACCOUNT_HOST
            )
        )
    return roll_forward(table, logons, ACCOUNT_HOST, clock)
