"""Incremental detection job: read new events, match rules, write anomalies, then advance the watermarks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from firstsight.baselines.known import Baselines
from firstsight.baselines.month_tables import MonthStore
from firstsight.clock import Period, RunClock
from firstsight.detection.matchers import MATCHERS, RecentKeys
from firstsight.folders import child_path
from firstsight.functions.frames import collect_bounded, create_local_df, union_by_name
from firstsight.functions.keys import prepend_key_hash, deterministic_id
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.plans.rulebook import RuleBook, Source
from firstsight.plans.scans import RULE_KEY, scan_rule_rows_by_source
from firstsight.scratch import materialize, scratch_scope
from firstsight.session import run_pair_concurrently
from firstsight.sinks.anomalies import ANOMALY_SCHEMA, AnomalySink, AnomalyTable
from firstsight.sinks.marks import WatermarkTable
from firstsight.sources.marks import WATERMARK_KEY, Watermarks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Findings:
    """A run's anomalies for ``days`` and the watermarks to commit after writing them, both from the same read."""

    anomalies: DataFrame
    marks: Watermarks
    days: Sequence[date]

    def computed(self) -> "Findings":
        """Return a copy with the anomalies materialized, so they no longer depend on the event store."""
        return replace(self, anomalies=materialize(self.anomalies, "anomalies"))


def reduce_to_keys(rule_rows: DataFrame) -> DataFrame:
    """Materialize one row per rule, source, key and ``period_start``, with ``earliest`` event and ``newest`` time."""
    keys = rule_rows.groupBy(
        *prepend_key_hash(RULE_KEY), *WATERMARK_KEY, "period_start"
    ).agg(
        F.min(struct("ts", "source_table", "record_id", "context_values")).alias(
            "earliest"
        ),
        F.max("ts").alias("newest"),
    )
    return materialize(keys.drop("key_hash"), "recent-keys")


def match_rules(recent: RecentKeys, baselines: Baselines) -> list[DataFrame]:
    return [
        match(recent, baselines.only(kind))
        for kind, match in MATCHERS.items()
        if baselines.book.only(kind).rules
    ]


def build_anomalies(
    spark: SparkSession, matches: list[DataFrame], clock: RunClock, uuid: Column
) -> DataFrame:
    """Conform matches to ``ANOMALY_SCHEMA``. ``run_day`` is the date of the period a match was evaluated in."""
    empty_df = create_local_df(spark, [], ANOMALY_SCHEMA)
    run_columns = {
        "run_time": timestamp_ntz_lit(clock.run_time),
        "run_day": col("period_start").cast("date"),
    }
    return (
        union_by_name([empty_df, *matches])
        .withColumns(run_columns)
        .withColumn("uuid", uuid)
        .to(empty_df.schema)
    )


def find_anomalies(
    rulebook: RuleBook,
    clock: RunClock,
    watermarks: Watermarks | None = None,
    months: MonthStore | None = None,
    alert_every_run: bool = False,
) -> Findings:
    """Evaluate all rules on each source's unread rows as a single window, without modifying persisted state.

    An anomaly's ``uuid`` is derived from its rule, product, key and day, so the sink deduplicates it across
    that day's runs. With ``alert_every_run``, the run time is used instead of the day.
    """

    def get_unread_period(source: Source) -> Period:
        return clock.unread((watermarks or {}).get(source.mark_key))

    def read_recent_keys() -> tuple[RecentKeys, Watermarks]:
        rule_rows = scan_rule_rows_by_source(
            rulebook, lambda source: [get_unread_period(source)]
        )
        keys = reduce_to_keys(
            rule_rows.withColumn("period_start", timestamp_ntz_lit(clock.midnight))
        )
        totals = keys.groupBy(WATERMARK_KEY).agg(
            F.max("newest").alias("newest"), count("*").alias("size")
        )
        table_stats = collect_bounded(totals, "source tables")
        max_ts_by_table = {
            (row.database_name, row.source_table): row.newest for row in table_stats
        }
        return RecentKeys(keys, sum(row.size for row in table_stats)), max_ts_by_table

    def resolve_baselines() -> Baselines:
        return Baselines.resolve(
            rulebook,
            clock.run_time,
            lambda source: clock.known_before(get_unread_period(source).start),
            months,
        )

    (recent, new_watermarks), baselines = run_pair_concurrently(
        rulebook.spark, read_recent_keys, resolve_baselines
    )
    log.info(
        "run at %s read %d keys from %d tables",
        clock.run_time,
        recent.size,
        len(new_watermarks),
    )
    matches = match_rules(recent, baselines) if recent.size else []
    uuid = deterministic_id(*RULE_KEY, "run_time" if alert_every_run else "run_day")
    return Findings(
        build_anomalies(rulebook.spark, matches, clock, uuid),
        new_watermarks,
        [clock.day],
    )


@dataclass(frozen=True)
class DetectionJob:
    """A stateless detection job. Each run resumes from the contents of the sink and the watermark table.

    Watermarks advance only after the anomalies are written, and the sink skips existing IDs. A run that fails
    at any point can therefore be retried without losing or duplicating anomalies.
    """

    book: RuleBook
    sink: AnomalySink
    marks: WatermarkTable
    months: MonthStore | None = None
    alert_every_run: bool = False

    @classmethod
    def in_folder(
        cls,
        rulebook: RuleBook,
        output_dir: str,
        months: MonthStore | None = None,
        alert_every_run: bool = False,
    ) -> "DetectionJob":
        """Create a job that stores a single anomaly table and its watermarks under ``output_dir``."""
        sink = AnomalyTable.at(rulebook.spark, child_path(output_dir, "anomalies"))
        return cls(
            rulebook,
            sink,
            WatermarkTable(rulebook.spark, child_path(output_dir, "marks")),
            months,
            alert_every_run,
        )

    def find(self, clock: RunClock) -> Findings:
        return find_anomalies(
            self.book, clock, self.marks.load(), self.months, self.alert_every_run
        )

    def commit(self, findings: Findings) -> Watermarks:
        """Write the anomalies, then advance and return the watermarks."""
        for day in findings.days:
            self.sink.write(findings.anomalies.where(col("run_day") == day), day)
        return self.marks.advance(findings.marks)

    def run(self, clock: RunClock) -> Watermarks:
        with scratch_scope(self.book.spark):
            return self.commit(self.find(clock))
