"""Daily summaries per key, used to derive the monthly baseline and full history without rereading raw events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead

from firstsight.clock import DEFAULT_CLOCK, Period, RunClock, filter_by_periods
from firstsight.functions.times import event_day, timestamp_ntz_lit, month_earlier
from firstsight.operators.novelty import merge_occurrences, occurrences
from firstsight.operators.sessions import assign_session_numbers
from firstsight.scratch import make_scratch_path
from firstsight.sinks.tables import VersionedTable, write_and_reload
from firstsight.sources.feeds import MAIL, MAIL_PAIR


def build_daily_summaries(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the first and last occurrence and the count of distinct ``records`` per key and ``event_day``."""
    return occurrences(
        events, [*keys, event_day()], count_distinct("record_id").alias("records")
    )


def merge_daily_summaries(
    summaries: DataFrame, keys: Sequence[str], clock: RunClock
) -> DataFrame:
    """Merge the summaries of past days that overlap the baseline window. Partial overlaps are counted in full."""
    start = clock.baseline.start
    past_days = summaries.where(
        (col("event_day") >= start.date()) & (col("event_day") < clock.day)
    )
    overlapping = past_days.where(col("last_occurrence") >= timestamp_ntz_lit(start))
    return merge_occurrences(
        overlapping,
        keys,
        count("*").alias("active_days"),
        F.sum("records").alias("records"),
    )


def baseline_daily_partials(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Store daily summaries of mail pairs and merge them into the monthly baseline.

    If ``day`` is given, as in a nightly run, only that day's events are read and only its partition is replaced.
    """
    summaries = build_daily_summaries(
        filter_by_periods(MAIL.read(spark, data_dir), Period.of_day(day)), MAIL_PAIR
    )
    table = VersionedTable(
        spark,
        output or make_scratch_path(spark, "mail-days"),
        summaries.schema,
        "event_day",
    )
    table.replace(summaries, [day] if day else [])
    return merge_daily_summaries(table.read(), MAIL_PAIR, clock)


def compute_activity_periods(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sessionize each key's daily summaries into activity periods, split at gaps longer than a calendar month."""
    sessionized = assign_session_numbers(summaries, keys, month_earlier, "spell_no")
    periods = merge_occurrences(
        sessionized, [*keys, "spell_no"], F.sum("records").alias("records")
    )
    window = Window.partitionBy(*keys).orderBy("spell_no")
    return periods.withColumn("next_spell_at", lead("first_occurrence").over(window))


def baseline_history_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each mail pair's activity periods, for point-in-time lookups of whether the pair was known."""
    history = compute_activity_periods(
        build_daily_summaries(MAIL.read(spark, data_dir), MAIL_PAIR), MAIL_PAIR
    )
    return write_and_reload(history, output or make_scratch_path(spark, "mail-spells"))
