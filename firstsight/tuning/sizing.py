"""Measure baseline sizes and the effect of baseline length and staleness on alerts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from firstsight.clock import DEFAULT_CLOCK, Period, RunClock, filter_by_periods
from firstsight.functions.frames import create_local_df
from firstsight.functions.keys import distinct_sketch
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.operators.novelty import (
    min_ts_in_period,
    summarize_key_presence,
    max_ts_in_period,
)
from firstsight.plans.rulebook import Source, load_rulebook
from firstsight.plans.scans import RULE_SCOPE, scan_sources
from firstsight.sources.feeds import ACCOUNT_HOST, MAIL, MAIL_PAIR, WINDOWS_EVENTS

HORIZON_DAYS = (1, 3, 7, 14, 21, 30, 45)
SKETCH_SCHEMA = "anomaly_code string, source_rows bigint, keys binary, actors binary"
# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def baseline_size_report(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count baseline rows, and distinct groups with and without context columns, per class and product."""
    rulebook = load_rulebook(spark, data_dir)
    group_cols = ["anomaly_class", "product"]

    def select_key_and_context(source: Source) -> DataFrame:
        key_cols = rulebook.key_columns(source.anomaly_class)
        context_cols = [
            name
            for name in rulebook.carried_columns(source.anomaly_class)
            if name not in key_cols
        ]
        baseline_events = filter_by_periods(
            source.feed.rows(rulebook.store), clock.baseline
        )
        return baseline_events.select(
            array(*key_cols).alias("key"),
            array(*context_cols).cast("array<string>").alias("context"),
        )

    sizes = (
        scan_sources(
            rulebook,
            rulebook.watched_sources,
            select_key_and_context,
            "key array<string>, context array<string>",
        )
        .groupBy(*group_cols, "key", "context")
        .count()
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("source_rows"),
            count("*").alias("carried_groups"),
            count_distinct("key").alias("key_groups"),
        )
    )
    products = [
        (name, product)
        for name in rulebook.classes
        for product in rulebook.products_of(name)
    ]
    report = (
        create_local_df(spark, products, "anomaly_class string, product string")
        .join(sizes, group_cols, "left")
        .fillna(0)
    )
    return report.withColumn(
        "carried_ratio", try_divide("carried_groups", "source_rows")
    )


def approx_rule_cardinality(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Estimate the distinct keys and actors in each rule's baseline, shuffling HLL sketches instead of keys."""
    rulebook = load_rulebook(spark, data_dir)

    def build_sketches(source: Source) -> DataFrame:
        rule_aggs = [
            struct(
                lit(rule.code).alias("anomaly_code"),
                count("*").alias("source_rows"),
                distinct_sketch(*rule.key_fields).alias("keys"),
                distinct_sketch(rule.target_field).alias("actors"),
            )
            for rule in rulebook.rules_of(source.anomaly_class)
        ]
        grouped_events = filter_by_periods(
            source.feed.rows(rulebook.store), clock.baseline
        ).groupBy(spark_partition_id() % MERGE_GROUPS)
        return grouped_events.agg(array(*rule_aggs).alias("rules")).select(
            inline("rules")
        )

    partial_sketches = scan_sources(
        rulebook, rulebook.watched_sources, build_sketches, SKETCH_SCHEMA
    )
    estimates = partial_sketches.groupBy(RULE_SCOPE).agg(
        F.sum("source_rows").alias("source_rows"),
        hll_sketch_estimate(hll_union_agg("keys")).alias("approx_keys"),
        hll_sketch_estimate(hll_union_agg("actors")).alias("approx_actors"),
    )
    rule_products = [(rule.code, product) for rule, product in rulebook.applications]
    rule_products_df = create_local_df(
        spark, rule_products, "anomaly_code string, product string"
    )
    return rule_products_df.join(estimates, RULE_SCOPE, "left").fillna(0)


def baseline_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    horizon_days: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Count the known account-host pairs and today's resulting alerts for each baseline length.

    A key's last occurrence is enough to evaluate every length, so the events are scanned only once.
    """
    longest_baseline = Period(
        clock.midnight - timedelta(days=max(horizon_days)), clock.midnight
    )
    presence = summarize_key_presence(
        WINDOWS_EVENTS.read(spark, data_dir),
        ACCOUNT_HOST,
        longest_baseline,
        clock.today,
    )

    def is_in_baseline(days: int) -> Column:
        return isnotnull("last_seen") & (
            col("last_seen") >= timestamp_ntz_lit(clock.midnight - timedelta(days=days))
        )

    actor_counts = presence.groupBy("target_user_name").agg(
        count("ts").alias("today"),
        *[
            count_if(is_in_baseline(days)).alias(f"known_{days}")
            for days in horizon_days
        ],
        *[
            count_if(isnotnull("ts") & ~is_in_baseline(days)).alias(f"new_{days}")
            for days in horizon_days
        ],
    )
    totals = [
        struct(
            lit(days).alias("horizon_days"),
            zeroifnull(F.sum(f"known_{days}")).alias("baseline_keys"),
            zeroifnull(F.sum("today")).alias("today_keys"),
            zeroifnull(F.sum(f"new_{days}")).alias("new_keys"),
            count_if(col(f"new_{days}") > 0).alias("actors"),
        )
        for days in horizon_days
    ]
    return actor_counts.select(array(*totals).alias("horizons")).select(
        inline("horizons")
    )


def stale_baseline_impact(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    age: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Return today's mail pairs that a baseline built ``age`` ago would classify differently from a fresh one."""
    fresh_period = clock.baseline
    stale_period = clock.earlier(age).baseline
    mail = filter_by_periods(
        MAIL.read(spark, data_dir), fresh_period, stale_period, clock.today
    )
    pairs = mail.groupBy(MAIL_PAIR).agg(
        min_ts_in_period(clock.today).alias("ts"),
        max_ts_in_period(fresh_period).alias("in_fresh"),
        max_ts_in_period(stale_period).alias("in_stale"),
    )
    return pairs.where(
        isnotnull("ts") & (isnull("in_fresh") != isnull("in_stale"))
    ).select(
        *MAIL_PAIR,
        when(isnull("in_stale"), "false_alert")
        .otherwise("missed_alert")
        .alias("effect"),
        "ts",
        coalesce("in_fresh", "in_stale").alias("last_seen"),
    )
