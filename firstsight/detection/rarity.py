"""Rules based on baseline frequency and volume rather than presence alone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    isnotnull,
    isnull,
    when,
)

from firstsight.clock import DEFAULT_CLOCK, TICK, Period, RunClock, filter_by_periods
from firstsight.functions.frames import drop_null_rows
from firstsight.functions.times import timestamp_ntz_lit, seconds_between
from firstsight.operators.novelty import summarize_key_presence
from firstsight.sources.feeds import (
    GROUP_ACTIONS,
    MAIL,
    MAIL_PAIR,
    MEMBER_ACTIONS,
    UNIX_EVENTS,
    WINDOWS_EVENTS,
    union_feeds,
)
from firstsight.sources.stores import FolderStore


def _baseline_day(clock: RunClock) -> Column:
    """Return the date of ``ts`` for rows in the baseline period, and null otherwise."""
    return when(clock.baseline.holds(), col("ts").cast("date"))


def rare_pair_alerts(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    usual_from_days: int = 3,
) -> DataFrame:
    """Return today's operator-group pairs that appear on fewer than ``usual_from_days`` baseline days."""
    changes = union_feeds(FolderStore(spark, data_dir), GROUP_ACTIONS, MEMBER_ACTIONS)
    pair_key = ["attacker_user_name", "group_name"]
    baseline_days = count_distinct(_baseline_day(clock)).alias("baseline_days")
    presence = summarize_key_presence(
        changes, pair_key, clock.baseline, clock.today, baseline_days
    )
    rare_pairs = presence.where(
        isnotnull("ts") & (col("baseline_days") < usual_from_days)
    )
    return rare_pairs.select(*pair_key, "baseline_days", "ts", "last_seen")


def fanout_above_history(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return senders whose distinct recipient count today exceeds their daily peak in the baseline."""
    mail = filter_by_periods(
        drop_null_rows(MAIL.read(spark, data_dir), MAIL_PAIR),
        clock.baseline,
        clock.today,
    )
    daily_counts = mail.groupBy(
        "sender_address", _baseline_day(clock).alias("baseline_day")
    ).agg(count_distinct("recipient_address").alias("recipients"))
    baseline_recipients = when(isnotnull("baseline_day"), col("recipients"))
    sender_stats = daily_counts.groupBy("sender_address").agg(
        F.max(when(isnull("baseline_day"), col("recipients"))).alias(
            "today_recipients"
        ),
        count("baseline_day").alias("active_days"),
        F.max(baseline_recipients).alias("peak_recipients"),
        avg(baseline_recipients).alias("mean_recipients"),
    )
    return sender_stats.where(col("today_recipients") > col("peak_recipients"))


def silent_hosts(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    regular_from_days: int = 5,
    silence: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return hosts that reported regularly in the baseline but sent no events in the trailing ``silence`` window."""
    logons = drop_null_rows(
        union_feeds(FolderStore(spark, data_dir), WINDOWS_EVENTS, UNIX_EVENTS),
        ["device_host"],
    )
    host_key = ["source_table", "device_host"]
    silence_period = Period(clock.run_time - silence + TICK, clock.run_time)
    baseline_days = count_distinct(_baseline_day(clock)).alias("baseline_days")
    presence = summarize_key_presence(
        logons, host_key, clock.baseline, silence_period, baseline_days
    )
    inactive_hosts = presence.where(
        isnull("ts") & (col("baseline_days") >= regular_from_days)
    )
    silent_hours = floor(
        seconds_between(col("last_seen"), timestamp_ntz_lit(clock.run_time)) / 3600
    )
    return inactive_hosts.select(
        *host_key, "baseline_days", "last_seen", silent_hours.alias("silent_hours")
    )
