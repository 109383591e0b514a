"""Detection with results that are independent of the run schedule.

Each row is evaluated in its own period rather than the run's. Novelty rules use the row's arrival day and that day's
baseline; aggregate rules use its clock-aligned tumbling window (slot). A delayed run, or one that spans midnight,
therefore writes the same anomalies as on-time runs would have.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from firstsight.baselines.known import Baselines
from firstsight.baselines.month_tables import (
    NIGHTLY_BUILD_TIME,
    MonthStore,
    build_month_tables,
)
from firstsight.clock import DAY, DEFAULT_CLOCK, TICK, Period, RunClock
from firstsight.detection.job import (
    DetectionJob,
    Findings,
    build_anomalies,
    match_rules,
    reduce_to_keys,
)
from firstsight.detection.matchers import RecentKeys
from firstsight.folders import child_path
from firstsight.functions.frames import collect_bounded, union_by_name
from firstsight.functions.keys import deterministic_id
from firstsight.functions.times import EPOCH, is_within_lateness_limit, slot_start
from firstsight.plans.rulebook import Source, load_rulebook
from firstsight.plans.scans import RULE_KEY, RULE_SCOPE, scan_rule_rows_by_source
from firstsight.plans.validation import AGGREGATE, LISTLIKE
from firstsight.scratch import make_scratch_path
from firstsight.session import run_concurrently
from firstsight.sources.marks import WATERMARK_KEY, Watermarks

# Grace period after a watermark during which rows with the same timestamp may still arrive in a store.
SETTLING_TIME = timedelta(hours=1)
# Offsets before the final run for an irregular schedule: around midnight, after a gap, and off window boundaries.
IRREGULAR_RUN_OFFSETS = tuple(
    timedelta(minutes=minutes) for minutes in (725, 715, 240, 3, 0)
)


def period_id() -> Column:
    """Return a deterministic anomaly ID: one per day for a new key, or one per window for an actor above a threshold."""
    daily_id = deterministic_id(*RULE_KEY, "run_day")
    window_id = deterministic_id(*RULE_KEY, "period_start")
    return when(isnull("recent_keys"), daily_id).otherwise(window_id)


class ContinuousJob(DetectionJob):
    """A schedule-independent detection job for rows that arrive within the lateness limit of their event time."""

    def find(self, clock: RunClock) -> Findings:
        watermarks = self.marks.load()
        spark = self.book.spark
        start_times = {
            key: clock.unread(watermarks.get(key)).start
            for key in {source.mark_key for source in self.book.sources}
        }
        keys_df = reduce_to_keys(self._unread_rows(clock, start_times)).withColumn(
            "day", col("period_start").cast("date")
        )
        summary_df = keys_df.groupBy(*WATERMARK_KEY, "anomaly_code", "day").agg(
            F.max("newest").alias("newest"), count("*")
        )
        summary_rows = sorted(
            collect_bounded(summary_df, "rules, tables and days"),
            key=lambda row: row.newest,
        )

        def evaluate_day(day: date) -> list[DataFrame]:
            def get_baseline_period(source: Source) -> Period:
                return clock.known_before(start_times[source.mark_key], day)

            day_rows = [row for row in summary_rows if row.day == day]
            rulebook = self.book.where(
                lambda rule: any(row.anomaly_code == rule.code for row in day_rows)
            )
            recent_keys = RecentKeys(
                keys_df.where(col("day") == day), size=sum(row[-1] for row in day_rows)
            )
            return match_rules(
                recent_keys,
                Baselines.resolve(
                    rulebook, clock.run_time, get_baseline_period, self.months
                ),
            )

        days = sorted(
            {
                row.day
                for row in summary_rows
                if row.newest >= start_times[row.database_name, row.source_table]
            }
        )
        match_dfs = [
            match_df
            for day_matches in run_concurrently(spark, evaluate_day, days)
            for match_df in day_matches
        ]
        # Watermarks are inclusive. Advance past finalised timestamps, or an idle source would reprocess a past day forever.
        finalized_until = min(clock.midnight, clock.run_time - SETTLING_TIME)
        new_watermarks = {
            (row.database_name, row.source_table): row.newest
            + TICK * (row.newest <= finalized_until)
            for row in summary_rows
        }
        return Findings(
            build_anomalies(spark, match_dfs, clock, period_id()), new_watermarks, days
        ).computed()

    def _unread_rows(self, clock: RunClock, start_times: Watermarks) -> DataFrame:
        """Read new rows. Aggregate rules reread from the window start, as the previous run may have ended mid-window."""
        window_duration = clock.recent_length

        def get_incremental_periods(source: Source) -> list[Period]:
            return [Period(start_times[source.mark_key], clock.run_time)]

        def get_window_aligned_periods(source: Source) -> list[Period]:
            start = start_times[source.mark_key]
            return [Period(start - (start - EPOCH) % window_duration, clock.run_time)]

        daily_df = scan_rule_rows_by_source(
            self.book.only(LISTLIKE), get_incremental_periods
        )
        windowed_df = scan_rule_rows_by_source(
            self.book.only(AGGREGATE).without_context(), get_window_aligned_periods
        )
        # A day's baseline includes the midnight that starts it, so rows at exactly midnight belong to the previous day.
        dfs = [
            daily_df.withColumn("period_start", slot_start(col("ts") - lit(TICK), DAY)),
            windowed_df.withColumn(
                "period_start", slot_start(col("ts"), window_duration)
            ),
        ]
        return union_by_name(dfs).where(is_within_lateness_limit(clock.lateness_limit))


def detect_around_the_clock(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    runs: Sequence[timedelta] = IRREGULAR_RUN_OFFSETS,
) -> DataFrame:
    """Replay the last 24 hours of the baseline and detection jobs for all rules, and return the stored anomalies.

    Monthly baseline tables are built nightly. ``runs`` lists each detection run's offset before ``clock.run_time``.
    Changing the schedule affects only the ``run_time`` of the anomalies.
    """
    rulebook, clock = load_rulebook(spark, data_dir).without_context(), replace(
        clock, month_from="midnight"
    )
    output = output or make_scratch_path(spark, "around-the-clock")
    month_store = MonthStore.under(spark, child_path(output, "months"))
    job = ContinuousJob.in_folder(rulebook, output, month_store)
    job.marks.advance(
        {source.mark_key: clock.run_time - DAY for source in rulebook.sources}
    )
    pending_builds = [
        day_clock.at(NIGHTLY_BUILD_TIME) for day_clock in clock.series(2, DAY)
    ]
    for run_clock in map(clock.earlier, sorted(runs, reverse=True)):
        while pending_builds and pending_builds[0].run_time <= run_clock.run_time:
            build_month_tables(rulebook, pending_builds.pop(0), month_store)
        job.run(run_clock)
    return job.sink.read().select(
        *RULE_SCOPE, "period_start", "key_values", "ts", "run_time"
    )
