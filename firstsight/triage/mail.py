"""Triage context for new sender-recipient pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    size,
    sort_array,
    struct,
    when,
)

from firstsight.clock import DEFAULT_CLOCK, Period, RunClock, filter_by_periods
from firstsight.detection.standard_rules import MAIL_CONTEXT
from firstsight.functions.frames import drop_null_rows
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.operators.joins import null_safe_join, with_match_flag
from firstsight.operators.novelty import summarize_key_presence, filter_unseen_keys
from firstsight.scratch import materialize
from firstsight.sources.feeds import MAIL, MAIL_PAIR


def anomaly_actor_context(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return all recent mail from senders with a new pair, flagging the rows that belong to new pairs."""
    mail = drop_null_rows(MAIL.read(spark, data_dir), ["sender_address"])
    recent_mail = (
        filter_by_periods(mail, clock.recent)
        .groupBy(*MAIL_PAIR, *MAIL_CONTEXT)
        .agg(F.min("ts").alias("ts"))
    )
    recent_mail = materialize(recent_mail, "recent-mail")
    new_pairs = filter_unseen_keys(
        recent_mail.select(MAIL_PAIR),
        filter_by_periods(mail, clock.baseline),
        MAIL_PAIR,
    )
    new_pairs = materialize(new_pairs.distinct(), "new-pairs")
    senders = new_pairs.groupBy("sender_address").agg(
        count("*").alias("sender_new_pairs")
    )
    return null_safe_join(
        with_match_flag(recent_mail, new_pairs, MAIL_PAIR, "is_new"),
        senders,
        ["sender_address"],
    )


def anomaly_digest_by_actor(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return one row per sender with today's new recipients in time order and the baseline recipient count.

    Each array is bounded by one day's new pairs: duplicates and known recipients are excluded.
    """
    pairs = summarize_key_presence(
        drop_null_rows(MAIL.read(spark, data_dir), MAIL_PAIR),
        MAIL_PAIR,
        clock.baseline,
        clock.today,
    )
    pairs = materialize(pairs, "mail-pairs")
    sorted_recipients = sort_array(collect_list(struct("ts", "recipient_address")))
    new_recipients = (
        pairs.where(isnull("last_seen"))
        .groupBy("sender_address")
        .agg(sorted_recipients.alias("new_pairs"))
    )
    counts = pairs.groupBy("sender_address").agg(
        count("ts").alias("today_recipients"),
        count("last_seen").alias("baseline_recipients"),
    )
    return new_recipients.join(counts, "sender_address").select(
        "sender_address",
        col("new_pairs.recipient_address").alias("new_recipients"),
        get("new_pairs.ts", 0).alias("first_ts"),
        "today_recipients",
        "baseline_recipients",
        (size("new_pairs") / col("today_recipients")).alias("new_share"),
    )


def novelty_reasons(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Classify today's new pairs by reason: reply, lapsed contact, unknown address or new link between known ones."""
    mail = drop_null_rows(MAIL.read(spark, data_dir), MAIL_PAIR)
    pairs = materialize(
        summarize_key_presence(
            mail, MAIL_PAIR, Period(end=clock.baseline.end), clock.today
        ),
        "mail-pairs",
    )
    in_baseline = isnotnull("last_seen") & (
        col("last_seen") >= timestamp_ntz_lit(clock.baseline.start)
    )
    known_pairs = pairs.where(in_baseline).select(MAIL_PAIR)
    known_addresses = known_pairs.select(explode(array(*MAIL_PAIR))).distinct()

    new_pairs = pairs.where(isnotnull("ts") & ~in_baseline)
    new_pairs = with_match_flag(
        new_pairs, known_pairs.toDF(*reversed(MAIL_PAIR)), MAIL_PAIR, "is_reply"
    )
    new_pairs = with_match_flag(
        new_pairs,
        known_addresses.toDF("sender_address"),
        ["sender_address"],
        "sender_known",
    )
    new_pairs = with_match_flag(
        new_pairs,
        known_addresses.toDF("recipient_address"),
        ["recipient_address"],
        "recipient_known",
    )
    reason = (
        when(col("is_reply"), "reply")
        .when(isnotnull("last_seen"), "lapsed")
        .when(~col("sender_known") & ~col("recipient_known"), "both_unknown")
        .when(~col("sender_known"), "unknown_sender")
        .when(~col("recipient_known"), "unknown_recipient")
        .otherwise("new_link")
    )
    return new_pairs.select(*MAIL_PAIR, "ts", reason.alias("reason"))
