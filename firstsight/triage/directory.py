"""Enrich new logons with point-in-time directory data about the account."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull, lit, when, zeroifnull

from firstsight.clock import DEFAULT_CLOCK, Period, RunClock, filter_by_periods
from firstsight.functions.frames import drop_null_rows
from firstsight.operators.joins import null_safe_join, prefilter_by_keys
from firstsight.operators.novelty import get_new_keys_today
from firstsight.operators.timejoins import asof_join
from firstsight.scratch import materialize
from firstsight.sources.feeds import (
    ACCOUNT_HOST,
    MEMBER_GRANTS,
    UNIT_CHANGES,
    WINDOWS_EVENTS,
    WINDOWS_LOGONS,
)
from firstsight.sources.stores import FolderStore

ACCOUNT_KEY = ["target_user_name"]


def grant_before_new_host(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    look_back: timedelta = timedelta(days=1),
) -> DataFrame:
    """Join each of today's new logons to the latest preceding group grant within ``look_back``, flagging self-grants."""
    store = FolderStore(spark, data_dir)
    logons = materialize(
        get_new_keys_today(
            drop_null_rows(WINDOWS_LOGONS.rows(store), ACCOUNT_HOST),
            ACCOUNT_HOST,
            clock,
        ),
        "new-logons",
    )
    grants = filter_by_periods(
        drop_null_rows(MEMBER_GRANTS.rows(store), ACCOUNT_KEY),
        Period(clock.midnight - look_back, clock.run_time),
    )
    grants = grants.select(
        *ACCOUNT_KEY, "ts", "record_id", "group_name", "attacker_user_name"
    )

    grant = when(col("latest.ts") >= col("ts") - lit(look_back), col("latest"))
    return asof_join(logons, grants, ACCOUNT_KEY, "latest").select(
        *ACCOUNT_HOST,
        "ts",
        grant["group_name"].alias("group_name"),
        grant["attacker_user_name"].alias("granted_by"),
        grant["ts"].alias("granted_at"),
        grant["attacker_user_name"]
        .eqNullSafe(col("target_user_name"))
        .alias("self_granted"),
    )


def unit_peer_novelty(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return today's new logons with the number of accounts that used the host while in the same organizational unit."""
    store = FolderStore(spark, data_dir)
    logons = drop_null_rows(WINDOWS_EVENTS.rows(store), ACCOUNT_HOST)
    unit_changes = drop_null_rows(
        UNIT_CHANGES.rows(store), [*ACCOUNT_KEY, "new_ou"]
    ).select(*ACCOUNT_KEY, "ts", "record_id", "new_ou")

    def with_unit(df: DataFrame) -> DataFrame:
        return asof_join(df, unit_changes, ACCOUNT_KEY, "change").select(
            *df.columns, col("change.new_ou").alias("unit")
        )

    new_logons = materialize(
        get_new_keys_today(logons, ACCOUNT_HOST, clock), "new-logons"
    )
    hosts = new_logons.select("device_host").distinct()
    baseline_logons = prefilter_by_keys(
        filter_by_periods(logons, clock.baseline),
        hosts,
        ["device_host"],
        at_most=new_logons.count(),
    )
    peer_counts = (
        drop_null_rows(
            with_unit(baseline_logons.select(*ACCOUNT_HOST, "ts").distinct()), ["unit"]
        )
        .groupBy("device_host", "unit")
        .agg(count_distinct("target_user_name").alias("peers"))
    )
    return (
        null_safe_join(
            with_unit(new_logons), peer_counts, ["device_host", "unit"], "left"
        )
        .withColumn("peers", when(isnotnull("unit"), zeroifnull("peers")))
        .withColumn("new_for_unit", col("peers") == 0)
    )
