"""Updates to a stored baseline driven by rule changes and analyst reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from firstsight.clock import DEFAULT_CLOCK, RunClock, filter_by_periods
from firstsight.folders import child_path
from firstsight.functions.frames import union_by_name
from firstsight.functions.keys import deterministic_id
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.operators.joins import (
    null_safe_join,
    prefilter_by_keys,
    with_match_flag,
)
from firstsight.operators.novelty import merge_occurrences, occurrences
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import AppendTable, VersionedTable
from firstsight.sources.feeds import (
    ACCOUNT_HOST,
    ACCOUNT_HOST_TYPE,
    MAIL,
    MAIL_PAIR,
    WINDOWS_EVENTS,
)
from firstsight.sources.reviews import read_mail_labels

OCCURRENCE_COLUMNS = ("first_occurrence", "last_occurrence")


class BaselineMismatchError(RuntimeError):
    """Raised when the baseline recomputed from events does not match the stored baseline."""


def backfill_missing_columns(
    table: VersionedTable, events: DataFrame, required_columns: Sequence[str]
) -> bool:
    """Add any ``required_columns`` missing from a stored baseline, and return whether any were added.

    The new columns are backfilled from the baseline's ``events``; padding existing rows with nulls would make a real
    null look known. The table is replaced only if all existing keys and their occurrence timestamps are unchanged.
    """
    stored = table.read()
    keys = [name for name in stored.columns if name not in OCCURRENCE_COLUMNS]
    missing = [name for name in required_columns if name not in keys]
    if not missing:
        return False
    backfilled = materialize(occurrences(events, [*keys, *missing]), "widened-baseline")
    combined = union_by_name([stored, merge_occurrences(backfilled, keys)])
    if not combined.groupBy(stored.columns).count().where(col("count") != 2).isEmpty():
        raise BaselineMismatchError(
            f"adding {', '.join(missing)} would change the keys stored at {table.path}"
        )
    table.replace(backfilled)
    return True


def baseline_add_field(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Add ``logon_type`` to the account/host baseline and return it, building the baseline first if it is missing."""
    baseline_events = filter_by_periods(
        WINDOWS_EVENTS.read(spark, data_dir), clock.baseline
    )
    table = VersionedTable(spark, output or make_scratch_path(spark, "logon-baseline"))
    if not table.exists():
        table.replace(occurrences(baseline_events, ACCOUNT_HOST))
    backfill_missing_columns(table, baseline_events, ACCOUNT_HOST_TYPE)
    return table.read()


def baseline_purge_malicious(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Delete pairs that analysts labeled malicious from the mail baseline, so that a recurrence alerts again.

    Returns this run's audit rows. They are written before the delete so that every deletion is recorded.
    """
    mail = MAIL.read(spark, data_dir)
    baseline_events = filter_by_periods(mail, clock.baseline)
    output = output or make_scratch_path(spark, "baseline-purge")
    baseline = VersionedTable(spark, child_path(output, "baseline"))
    if not baseline.exists():
        baseline.replace(occurrences(baseline_events, MAIL_PAIR))
    stored = baseline.read()

    malicious = materialize(
        read_mail_labels(spark, data_dir, clock.run_time).where("malicious"),
        "malicious-records",
    )
    records = prefilter_by_keys(
        baseline_events.select("record_id", *MAIL_PAIR), malicious, ["record_id"]
    ).distinct()
    flagged_pairs = (
        records.join(malicious, "record_id")
        .groupBy(MAIL_PAIR)
        .agg(count("*").alias("malicious_records"))
    )
    today_pairs = filter_by_periods(mail, clock.today).select(MAIL_PAIR).distinct()
    purged = (
        with_match_flag(
            null_safe_join(flagged_pairs, stored, MAIL_PAIR),
            today_pairs,
            MAIL_PAIR,
            "recurs_today",
        )
        .withColumn("purged_at", timestamp_ntz_lit(clock.run_time))
        .withColumn("purge_id", deterministic_id("purged_at", *MAIL_PAIR))
    )
    audit_table = AppendTable(spark, child_path(output, "audit"), purged.schema)
    audit_table.append_new(purged, ["purge_id"])
    audit_rows = audit_table.read().where(
        col("purged_at") == timestamp_ntz_lit(clock.run_time)
    )
    baseline.replace(null_safe_join(stored, audit_rows, MAIL_PAIR, "left_anti"))
    return audit_rows.select(
        *MAIL_PAIR, "malicious_records", "last_occurrence", "recurs_today"
    )
