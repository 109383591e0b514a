"""Backtest rules on historical data to measure alert volume and outcomes."""

from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    trunc,
    try_divide,
    when,
)

from firstsight.clock import ALL_TIME, DAY, DEFAULT_CLOCK, TICK, Period, RunClock
from firstsight.functions.times import event_day, is_within_lateness_limit, slot_number
from firstsight.operators.daily import (
    get_active_key_days,
    is_in_daily_baseline,
    with_has_baseline,
    with_is_new,
)
from firstsight.operators.joins import prefilter_by_keys
from firstsight.plans.rulebook import load_rulebook
from firstsight.plans.scans import (
    RULE_KEY,
    RULE_SCOPE,
    scan_rule_rows,
    with_rule_details,
    drop_products_without_baseline,
)
from firstsight.plans.validation import AGGREGATE, LISTLIKE
from firstsight.scratch import materialize
from firstsight.sources.feeds import MAIL, MAIL_PAIR
from firstsight.sources.reviews import read_mail_labels


def rule_backtest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active keys, and the anomalies and actors that would have been flagged, per novelty rule, product and day."""
    rulebook = load_rulebook(spark, data_dir).only(LISTLIKE)
    keys = with_rule_details(
        get_active_key_days(scan_rule_rows(rulebook, ALL_TIME), RULE_KEY), rulebook
    )
    is_new = col("timely") & ~col("known")
    daily_counts = keys.groupBy(*RULE_SCOPE, "event_day").agg(
        F.min("first_arrival").alias("first_arrival"),
        count_if("timely").alias("active_keys"),
        count_if(is_new).alias("anomalies"),
        count_distinct(when(is_new, struct("target_value"))).alias("actors"),
    )
    daily_counts = daily_counts.withColumn(
        "cold_start", ~is_in_daily_baseline(RULE_SCOPE, until="event_day")
    )
    alert_count_cols = [
        when(col("cold_start"), 0).otherwise(col(name)).alias(name)
        for name in ("anomalies", "actors")
    ]
    return daily_counts.where(col("active_keys") > 0).select(
        *RULE_SCOPE, "event_day", "active_keys", *alert_count_cols, "cold_start"
    )


def novelty_recurrence(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    age: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Count the anomalies from the day ``age`` ago, and how many recurred on a later day, per novelty rule and product.

    A rule whose new keys mostly recur is detecting routine change, such as new staff, rather than incidents.
    The full day is evaluated against the one-month baseline ending at the start of that day.
    """
    backtest_clock = clock.earlier(age).at(time.min)
    backtest_day = Period(backtest_clock.midnight + TICK, backtest_clock.midnight + DAY)
    follow_up_period = Period(backtest_day.end + TICK, clock.run_time)
    rulebook = drop_products_without_baseline(
        load_rulebook(spark, data_dir).only(LISTLIKE), backtest_clock.baseline
    )
    keys = (
        scan_rule_rows(rulebook, Period(backtest_clock.baseline.start, clock.run_time))
        .groupBy(RULE_KEY)
        .agg(
            (
                bool_or(backtest_day.holds() & is_within_lateness_limit())
                & ~bool_or(backtest_clock.baseline.holds())
            ).alias("was_new"),
            bool_or(follow_up_period.holds()).alias("came_back"),
        )
    )
    return (
        keys.where("was_new")
        .groupBy(RULE_SCOPE)
        .agg(count("*").alias("anomalies"), count_if("came_back").alias("recurred"))
        .withColumn("recurrence_rate", col("recurred") / col("anomalies"))
    )


def threshold_calibration(
    spark: SparkSession, data_dir: str, slot: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count the alerts and actors that each candidate threshold would have produced, per aggregate rule and product.

    The window functions run over distinct count values, and n events can produce at most sqrt(2n) of those.
    """
    rulebook = load_rulebook(spark, data_dir).only(AGGREGATE)
    actor_keys = [*RULE_SCOPE, "target_value"]
    slot_counts = (
        with_rule_details(
            scan_rule_rows(rulebook, ALL_TIME).where(is_within_lateness_limit()),
            rulebook,
        )
        .groupBy(*actor_keys, slot_number(col("ts"), slot))
        .agg(count_distinct("key_values").alias("threshold"))
    )
    histogram = (
        slot_counts.groupBy(*actor_keys, "threshold")
        .count()
        .withColumn(
            "is_peak",
            col("threshold") == F.max("threshold").over(Window.partitionBy(actor_keys)),
        )
        .groupBy(*RULE_SCOPE, "threshold")
        .agg(F.sum("count").alias("cells"), count_if("is_peak").alias("peaking_actors"))
    )
    rule_window = Window.partitionBy(RULE_SCOPE)
    cumulative_window = rule_window.orderBy(desc("threshold"))
    alerts = F.sum("cells").over(cumulative_window)
    return histogram.select(
        *RULE_SCOPE,
        "threshold",
        alerts.alias("alerts"),
        F.sum("peaking_actors").over(cumulative_window).alias("actors"),
        (alerts / F.sum("cells").over(rule_window)).alias("alert_share"),
    )


def rule_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly confusion matrix, precision and recall of the new-recipient rule from analyst labels."""
    mail = MAIL.read(spark, data_dir)
    labels = materialize(read_mail_labels(spark, data_dir), "labels")
    records = mail.select(
        "record_id", *MAIL_PAIR, event_day(), is_within_lateness_limit().alias("timely")
    )
    labelled = (
        prefilter_by_keys(records, labels, ["record_id"])
        .distinct()
        .join(labels, "record_id")
    )
    evaluated = with_has_baseline(with_is_new(labelled, mail, MAIL_PAIR), mail)

    flagged = col("timely") & col("has_baseline") & col("is_new")
    malicious = col("malicious")
    true_positives = count_if(flagged & malicious)
    return evaluated.groupBy(trunc("event_day", "week").alias("week_start")).agg(
        true_positives.alias("true_alerts"),
        count_if(flagged & ~malicious).alias("false_alerts"),
        count_if(~flagged & malicious).alias("missed"),
        count_if(~flagged & ~malicious).alias("quiet"),
        try_divide(true_positives, count_if(flagged)).alias("alert_precision"),
        try_divide(true_positives, count_if(malicious)).alias("alert_recall"),
    )
