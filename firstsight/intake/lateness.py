"""Quarantine and ingestion lag metrics for late-arriving events."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, percentile_approx, when

from firstsight.clock import Period, filter_by_periods
from firstsight.functions.frames import drop_null_rows
from firstsight.functions.times import (
    LATENESS_LIMIT,
    event_day,
    is_within_lateness_limit,
    seconds_between,
)
from firstsight.scratch import make_scratch_path
from firstsight.sinks.tables import AppendTable
from firstsight.sources.stores import EVENT_KEY, FolderStore

LAG_PERCENTILES = (50, 95, 99)
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def _lag_seconds() -> Column:
    return seconds_between(col("end_time"), col("ts"))


def late_row_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Quarantine and list the rows that the lateness limit excludes from detection.

    Rows are deduplicated and stored with all their columns. If ``day`` is given, as in a nightly run, only that day's
    events are read and listed.
    """
    period = Period.of_day(day)
    late_events = (
        filter_by_periods(FolderStore(spark, data_dir).all_events(), period)
        .where(~is_within_lateness_limit())
        .distinct()
    )
    reason = when(isnull("end_time"), "no_end_time").otherwise("late")
    annotated = late_events.withColumns(
        {"reason": reason, "lag_seconds": _lag_seconds(), "event_day": event_day()}
    )
    quarantine = AppendTable(
        spark,
        output or make_scratch_path(spark, "late-rows"),
        annotated.schema,
        "event_day",
    )
    quarantine.append_new(annotated, EVENT_KEY, among=[period])
    return quarantine.read([period]).select(
        *EVENT_KEY, "ts", "end_time", "reason", "lag_seconds"
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late row counts and approximate ingestion lag quantiles, in seconds, per table and day."""
    events = drop_null_rows(
        FolderStore(spark, data_dir).all_events(), ["end_time"]
    ).withColumn("lag", _lag_seconds())
    quantiles = percentile_approx(
        "lag", [percentile / 100 for percentile in LAG_PERCENTILES], QUANTILE_ACCURACY
    )
    return events.groupBy("source_table", event_day()).agg(
        count("*").alias("row_count"),
        count_if(col("lag") >= LATENESS_LIMIT.total_seconds()).alias("late_rows"),
        *[
            quantiles[i].alias(f"lag_p{percentile}")
            for i, percentile in enumerate(LAG_PERCENTILES)
        ],
    )
