"""Correlate VPN access from new addresses with the events shortly before or after it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.functions.frames import drop_null_rows
from firstsight.functions.times import event_day, slot_number
from firstsight.operators.daily import with_is_new
from firstsight.operators.novelty import get_new_rows_today, occurrences
from firstsight.operators.timejoins import (
    asof_join,
    count_preceding,
    join_adjacent_slots,
)
from firstsight.scratch import materialize
from firstsight.sources.feeds import (
    ACCOUNT_ADDRESS,
    ACCOUNT_HOST,
    VPN_DENIALS,
    VPN_GRANTS,
    WINDOWS_LOGONS,
)
from firstsight.sources.stores import FolderStore


def new_address_then_new_host(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    max_delay: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Match VPN grants from a new address to each new host the account then logged on to within ``max_delay``.

    Grants are joined to one summary per host and time slot rather than to every logon; an as-of join then finds the
    first logon. This keeps the cost proportional to the result size, even for accounts with very frequent logons.
    """
    store = FolderStore(spark, data_dir)
    grants = get_new_rows_today(
        drop_null_rows(VPN_GRANTS.rows(store), ACCOUNT_ADDRESS),
        ACCOUNT_ADDRESS,
        clock,
        "record_id",
    )
    logons = get_new_rows_today(
        drop_null_rows(WINDOWS_LOGONS.rows(store), ACCOUNT_HOST), ACCOUNT_HOST, clock
    )
    logons = materialize(logons, "new-logons")

    logon_summaries = occurrences(
        logons, [*ACCOUNT_HOST, slot_number(col("ts"), max_delay)]
    )
    grant_host_pairs = (
        join_adjacent_slots(
            grants,
            logon_summaries,
            ["target_user_name"],
            "ts",
            "first_occurrence",
            max_delay,
        )
        .where(
            col("ts").between(
                col("first_occurrence") - lit(max_delay), col("last_occurrence")
            )
        )
        .select("record_id", "device_host", *ACCOUNT_ADDRESS, "ts")
        .distinct()
    )
    return asof_join(
        materialize(grant_host_pairs, "chains"),
        logons,
        ACCOUNT_HOST,
        "logon",
        forward=True,
    ).select(
        col("record_id").alias("grant_id"),
        "device_host",
        *ACCOUNT_ADDRESS,
        col("ts").alias("grant_ts"),
        col("logon.ts").alias("logon_ts"),
    )


def denials_before_new_address(
    spark: SparkSession,
    data_dir: str,
    min_denials: int = 3,
    look_back: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Likely guessed passwords: access granted from a new address right after the account was denied several times."""
    store = FolderStore(spark, data_dir)
    record_cols = ["record_id", *ACCOUNT_ADDRESS, "ts"]
    grants = drop_null_rows(VPN_GRANTS.rows(store), ACCOUNT_ADDRESS)
    denials = (
        drop_null_rows(VPN_DENIALS.rows(store), ACCOUNT_ADDRESS)
        .select(record_cols)
        .distinct()
    )

    denial_counts = count_preceding(
        grants.select(record_cols).distinct(),
        denials,
        ["target_user_name"],
        look_back,
        "denied",
    )
    suspicious_grants = denial_counts.where(
        col("denied.count") >= min_denials
    ).withColumn("event_day", event_day())
    new_address_grants = with_is_new(suspicious_grants, grants, ACCOUNT_ADDRESS).where(
        "is_new"
    )
    return count_preceding(
        new_address_grants, denials, ACCOUNT_ADDRESS, look_back, "denied_here"
    ).select(
        *record_cols,
        col("denied.count").alias("denials"),
        col("denied_here.count").alias("same_address_denials"),
        col("denied.first_ts").alias("first_denial_ts"),
    )
