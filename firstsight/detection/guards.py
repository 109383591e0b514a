"""Reports on alerts that detection suppresses or could suppress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, isnull, when

from firstsight.clock import DEFAULT_CLOCK, RunClock, filter_by_periods
from firstsight.operators.novelty import (
    min_ts_in_period,
    summarize_key_presence,
    max_ts_in_period,
)
from firstsight.sources.feeds import (
    ACCOUNT_HOST,
    ACCOUNT_HOST_TYPE,
    UNIX_EVENTS,
    WINDOWS_EVENTS,
    union_feeds,
)
from firstsight.sources.stores import FolderStore


def cold_start_guard(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count the alerts per logon product that are raised, or suppressed because it has no baseline yet."""
    logons = union_feeds(FolderStore(spark, data_dir), WINDOWS_EVENTS, UNIX_EVENTS)
    presence = summarize_key_presence(
        logons, ["device_product", *ACCOUNT_HOST], clock.baseline, clock.recent
    )
    is_cold_start = count("last_seen") == 0
    new_key_count = count_if(isnull("last_seen"))
    return presence.groupBy("device_product").agg(
        count("last_seen").alias("baseline_keys"),
        count("ts").alias("recent_keys"),
        is_cold_start.alias("cold_start"),
        when(is_cold_start, 0).otherwise(new_key_count).alias("anomalies"),
        when(is_cold_start, new_key_count).otherwise(0).alias("suppressed"),
    )


def repeat_alert_suppression(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return new logon keys in the recent window, flagged as ``raised`` unless already seen since midnight."""
    logons = filter_by_periods(
        WINDOWS_EVENTS.read(spark, data_dir), clock.baseline, clock.gap, clock.recent
    )
    presence = logons.groupBy(ACCOUNT_HOST_TYPE).agg(
        min_ts_in_period(clock.recent).alias("ts"),
        min_ts_in_period(clock.gap).alias("seen_earlier_at"),
        max_ts_in_period(clock.baseline).alias("last_seen"),
    )
    new_keys = presence.where(isnotnull("ts") & isnull("last_seen")).drop("last_seen")
    return new_keys.withColumn("raised", isnull("seen_earlier_at"))
