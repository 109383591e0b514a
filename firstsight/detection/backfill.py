"""Backfill detection for past days, using the month before each day as its baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, struct, when

from firstsight.clock import Period, filter_by_periods
from firstsight.functions.keys import prepend_key_hash
from firstsight.functions.times import (
    event_day,
    is_within_lateness_limit,
    subtract_months,
)
from firstsight.operators.daily import (
    get_monthly_first_days,
    get_new_key_days,
    with_has_baseline,
)
from firstsight.operators.joins import null_safe_join
from firstsight.scratch import make_scratch_path
from firstsight.sinks.tables import VersionedTable
from firstsight.sources.feeds import ACCOUNT_HOST, MAIL, MAIL_PAIR, WINDOWS_EVENTS


def novelty_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Backfill each day's new sender-recipient pairs into a table partitioned by day, and return the table.

    If ``day`` is given, only that partition is recomputed from its trailing month of events and overwritten.
    """
    mail_df = MAIL.read(spark, data_dir)
    if day:
        mail_df = filter_by_periods(mail_df, Period.of_days(subtract_months(day), day))
    first_on_time_event = F.min(
        when(is_within_lateness_limit(), struct("ts", "record_id", "message_id"))
    ).alias("earliest")
    new_pairs_df = get_new_key_days(mail_df, MAIL_PAIR, first_on_time_event).where(
        "timely"
    )
    anomalies_df = (
        with_has_baseline(
            new_pairs_df.where(col("event_day") == day) if day else new_pairs_df,
            mail_df,
        )
        .where("has_baseline")
        .select("event_day", *MAIL_PAIR, "earliest.ts", "earliest.message_id")
    )
    table = VersionedTable(
        spark,
        output or make_scratch_path(spark, "backfill"),
        anomalies_df.schema,
        "event_day",
    )
    table.replace(anomalies_df, [day] if day else [])
    return table.read()


def missed_novelty_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new account-host pairs that entered the baseline with no alert because all initial events arrived late."""
    logons_df = WINDOWS_EVENTS.read(spark, data_dir)
    join_keys = ["event_day", *ACCOUNT_HOST]
    lookahead_window = Window.partitionBy(prepend_key_hash(ACCOUNT_HOST)).orderBy(
        desc("event_day")
    )
    missed_df = (
        get_monthly_first_days(logons_df, ACCOUNT_HOST)
        .withColumn("next_timely_ts", F.min("first_timely").over(lookahead_window))
        .where(~col("known") & ~col("timely"))
    )
    grouped_late_logons = logons_df.where(~is_within_lateness_limit()).groupBy(
        event_day(), *ACCOUNT_HOST
    )
    missed_with_counts_df = null_safe_join(
        missed_df,
        grouped_late_logons.agg(count_distinct("record_id").alias("late_records")),
        join_keys,
    )
    return (
        with_has_baseline(missed_with_counts_df, logons_df)
        .where("has_baseline")
        .select(
            *join_keys,
            col("first_arrival").alias("ts"),
            "late_records",
            "next_timely_ts"
        )
    )
