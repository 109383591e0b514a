"""Single runs of the detection job."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct

from firstsight.baselines.month_tables import (
    NIGHTLY_BUILD_TIME,
    MonthStore,
    build_month_tables,
)
from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.detection.job import DetectionJob, find_anomalies
from firstsight.detection.standard_rules import MAIL_CONTEXT, NEW_RECIPIENT
from firstsight.folders import child_path
from firstsight.plans.rulebook import RuleBook, load_rulebook
from firstsight.plans.scans import RULE_KEY, RULE_SCOPE
from firstsight.plans.validation import AGGREGATE, LISTLIKE
from firstsight.scratch import make_scratch_path
from firstsight.settings import DEFAULT_ZONE
from firstsight.sinks.anomalies import AnomalyTable, RoutedAnomalies, expand_rule_fields
from firstsight.sources.feeds import MAIL, MAIL_PAIR
from firstsight.sources.marks import parse_watermarks
from firstsight.sources.stores import FolderStore, read_table

REPORT_COLUMNS = [*RULE_KEY, "anomaly", "target_value", "ts"]
# Columns that analysts use to search for anomalies.
SEARCHED_COLUMNS = (
    *MAIL_PAIR,
    *MAIL_CONTEXT,
    *"target_user_name attacker_user_name device_host logon_type attacker_address target_address".split(),
    *"operation source_region group_name".split(),
)


def detect_first_run(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Run all never-seen rules on the last five minutes and return the anomaly table.

    The anomalies and the watermarks for the next run are written under ``output``.
    """
    rulebook = load_rulebook(spark, data_dir).only(LISTLIKE)
    job = DetectionJob.in_folder(
        rulebook, output or make_scratch_path(spark, "detection")
    )
    job.run(clock)
    return job.sink.read().select(*REPORT_COLUMNS, "context_values", "uuid")


def detect_resume_from_marks(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Catch up after downtime, resuming each source from its ``saved_marks`` watermark if one can be parsed."""
    rulebook = load_rulebook(spark, data_dir).only(LISTLIKE)
    job = DetectionJob.in_folder(
        rulebook, output or make_scratch_path(spark, "detection")
    )
    job.marks.advance(
        parse_watermarks(read_table(spark, data_dir, "saved_marks"), zone)
    )
    job.run(clock)
    return job.sink.read().select(*REPORT_COLUMNS)


def detect_with_month_table(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Run one daily cycle: build the nightly month tables, then use them as the baseline instead of raw events."""
    rulebook = load_rulebook(spark, data_dir)
    output = output or make_scratch_path(spark, "daily-cycle")
    month_store = MonthStore.under(spark, child_path(output, "months"))
    build_month_tables(
        rulebook, clock.at(min(NIGHTLY_BUILD_TIME, clock.run_time.time())), month_store
    )
    job = DetectionJob.in_folder(rulebook.only(LISTLIKE), output, month_store)
    job.run(clock)
    return job.sink.read().select(*REPORT_COLUMNS, "baseline_from")


def detect_without_repeats(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Run all never-seen rules against a baseline that extends to the start of the recent window.

    The window's start is exclusive because the previous run already read it. Each key is therefore new in only
    one run, even for consumers that have no anomaly table to deduplicate against.
    """
    rulebook = load_rulebook(spark, data_dir).only(LISTLIKE).without_context()
    return find_anomalies(
        rulebook, replace(clock, baseline_until="recent_window")
    ).anomalies.select(*REPORT_COLUMNS)


def mail_new_recipients(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Write and return sender-recipient pairs from the last five minutes that are not in the baseline month."""
    rulebook = RuleBook.of_one_rule(FolderStore(spark, data_dir), NEW_RECIPIENT, MAIL)
    table = AnomalyTable.at(spark, output or make_scratch_path(spark, "mail-anomalies"))
    table.write(find_anomalies(rulebook, clock).anomalies, clock.day)
    return expand_rule_fields(table.read(), NEW_RECIPIENT).select(
        *MAIL_PAIR, *MAIL_CONTEXT, "ts", "anomaly", "uuid"
    )


def threshold_rules(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return actors whose distinct key count in the last five minutes reached an aggregate rule's threshold."""
    anomalies = find_anomalies(
        load_rulebook(spark, data_dir).only(AGGREGATE), clock
    ).anomalies
    return anomalies.select(
        *RULE_SCOPE, "target_value", "anomaly", "recent_keys", "baseline_keys", "ts"
    )


def count_by_destination(anomalies: DataFrame) -> DataFrame:
    """Return the anomaly count, distinct actor count and latest timestamp per destination, rule and product."""
    return anomalies.groupBy("destination", *RULE_SCOPE).agg(
        count("*").alias("anomalies"),
        count_distinct(struct("target_value")).alias("actors"),
        F.max("ts").alias("newest_ts"),
    )


def anomaly_sink_routing(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Write one run's anomalies to their configured tables and return the resulting counts per table."""
    rulebook = load_rulebook(spark, data_dir).only(LISTLIKE)
    sink = RoutedAnomalies.under(
        rulebook, output or make_scratch_path(spark, "destinations")
    )
    sink.write(find_anomalies(rulebook, clock).anomalies, clock.day)
    return count_by_destination(sink.read())


def anomaly_tables_named_columns(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    columns: Sequence[str] = SEARCHED_COLUMNS,
) -> DataFrame:
    """Write one run's never-seen anomalies with all fields of their class, and read back the given ``columns``.

    The rule file determines each table's schema. Columns that are not part of a rule's class are null.
    """
    rulebook = load_rulebook(spark, data_dir).with_class_context().only(LISTLIKE)
    sink = RoutedAnomalies.under(
        rulebook, output or make_scratch_path(spark, "destinations")
    )
    sink.write(find_anomalies(rulebook, clock).anomalies, clock.day)
    anomalies = sink.read()
    selected_columns = [
        name if name in anomalies.columns else lit(None).cast("string").alias(name)
        for name in columns
    ]
    return anomalies.select(
        *RULE_SCOPE,
        "source_table",
        "record_id",
        "anomaly",
        "ts",
        *selected_columns,
        "uuid"
    )
