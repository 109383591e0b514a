"""Consecutive detection runs that share persisted state."""

from dataclasses import replace
from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from firstsight.baselines.month_tables import MonthStore, build_month_tables
from firstsight.clock import DEFAULT_CLOCK, RunClock, filter_by_periods
from firstsight.detection.job import DetectionJob
from firstsight.detection.standard_rules import NEW_HOST, NEW_RECIPIENT
from firstsight.folders import child_path
from firstsight.functions.frames import collect_bounded, create_local_df
from firstsight.plans.rulebook import RuleBook, Source, load_sources
from firstsight.plans.scans import SOURCE_KEY, SOURCE_SCHEMA, scan_sources
from firstsight.scratch import make_scratch_path
from firstsight.settings import DEFAULT_ZONE
from firstsight.sinks.anomalies import expand_rule_fields
from firstsight.sinks.marks import WatermarkTable
from firstsight.sources.feeds import ACCOUNT_HOST, MAIL, MAIL_PAIR, WINDOWS_EVENTS
from firstsight.sources.marks import WATERMARK_KEY, parse_watermarks
from firstsight.sources.stores import FolderStore, read_table


def _prebuild_month_store(
    rulebook: RuleBook, first_run: RunClock, output_dir: str
) -> MonthStore:
    """Build the month table up front so that individual runs do not scan a month of raw events."""
    month_store = MonthStore.under(rulebook.spark, child_path(output_dir, "months"))
    build_month_tables(rulebook, first_run.at(time.min), month_store)
    return month_store


def detect_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    runs: int = 6,
) -> DataFrame:
    """Replay the mail rule's latest five-minute runs and return each run's alerts with its resulting watermark."""
    rule = replace(NEW_RECIPIENT, context_fields=())
    rulebook = RuleBook.of_one_rule(FolderStore(spark, data_dir), rule, MAIL)
    output = output or make_scratch_path(spark, "scheduled-runs")
    schedule = clock.series(runs, clock.recent_length)
    job = DetectionJob.in_folder(
        rulebook,
        output,
        _prebuild_month_store(rulebook, schedule[0], output),
        alert_every_run=True,
    )

    run_watermarks = [
        (run.run_time, job.run(run).get(rulebook.sources[0].mark_key))
        for run in schedule
    ]
    run_log = create_local_df(
        spark, run_watermarks, "run_time timestamp_ntz, mark_after timestamp_ntz"
    )
    alerts = expand_rule_fields(job.sink.read(), rule).join(
        broadcast(run_log), "run_time"
    )
    return alerts.select("run_time", *MAIL_PAIR, "ts", "mark_after")


def detect_restart_after_failure(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Simulate failure recovery with three hourly runs of the logon rule, two of which are interrupted and retried.

    The returned anomaly table is the same as uninterrupted runs would produce.
    """
    rulebook = RuleBook.of_one_rule(
        FolderStore(spark, data_dir), NEW_HOST, WINDOWS_EVENTS
    )
    output = output or make_scratch_path(spark, "restart-drill")
    start, first_run, second_run, third_run = clock.series(4, timedelta(hours=1))
    month_store = _prebuild_month_store(rulebook, first_run, output)

    def create_job() -> DetectionJob:
        return DetectionJob.in_folder(rulebook, output, month_store)

    job = create_job()
    job.marks.advance({rulebook.sources[0].mark_key: start.run_time})
    job.run(first_run)

    # The second run writes its anomalies but fails before committing its watermark.
    job.sink.write(job.find(second_run).anomalies, second_run.day)
    job = create_job()
    job.run(second_run)

    # The third run reads its events but fails before writing anything.
    job.find(third_run)
    job = create_job()
    job.run(third_run)

    anomalies = expand_rule_fields(job.sink.read(), NEW_HOST)
    return anomalies.select(
        *ACCOUNT_HOST, "run_time", "ts", col("uuid").alias("anomaly_id")
    )


def marks_advance(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Advance each source's watermark and report the old watermark, backlog row count and new watermark."""
    rulebook = load_sources(spark, data_dir)
    saved_watermarks = parse_watermarks(
        read_table(spark, data_dir, "saved_marks"), zone
    )
    watermarks = {
        source.mark_key: saved_watermarks[source.mark_key]
        for source in rulebook.sources
        if source.mark_key in saved_watermarks
    }

    def read_backlog(source: Source) -> DataFrame:
        return filter_by_periods(
            source.feed.rows(rulebook.store),
            clock.unread(saved_watermarks.get(source.mark_key)),
        ).select("ts")

    backlog_by_source = scan_sources(
        rulebook, rulebook.sources, read_backlog, "ts timestamp_ntz"
    ).groupBy(*SOURCE_KEY, "database_name")
    rows_read = {}
    for *source_id, database, row_count, max_ts in collect_bounded(
        backlog_by_source.agg(count("*"), F.max("ts")), "sources"
    ):
        rows_read[tuple(source_id)] = row_count
        watermark_key = (database, source_id[-1])
        watermarks[watermark_key] = max(max_ts, watermarks.get(watermark_key, max_ts))

    watermark_table = WatermarkTable(spark, output or make_scratch_path(spark, "marks"))
    watermark_table.advance(watermarks)
    report_rows = [
        (
            *source.id,
            source.feed.database,
            saved_watermarks.get(source.mark_key),
            rows_read.get(source.id, 0),
        )
        for source in rulebook.sources
    ]
    return (
        create_local_df(
            spark,
            report_rows,
            f"{SOURCE_SCHEMA}, old_mark timestamp_ntz, rows_read bigint",
        )
        .join(watermark_table.read(), WATERMARK_KEY, "left")
        .select(*SOURCE_KEY, "old_mark", "rows_read", col("mark").alias("new_mark"))
    )
