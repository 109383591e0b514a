"""Unsupervised ranking of account-days by how unusual their mix of anomalies is.

The model is the empirical distribution of all account-days with anomalies, in two factors: how often exactly this
set of rules fires together, and, for each of these rules, how often it fires at least this many times. The score
is the resulting surprisal in bits. The use of tail frequencies as outlier scores follows Li et al., "ECOD", 2022.

While a product's baseline covers only a few days, nearly every key is new. Each day is therefore compared with days in
the same baseline maturity bucket: one day of history, two to three, four to seven, or more.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    sort_array,
    struct,
    when,
)

from firstsight.clock import ALL_TIME
from firstsight.folders import child_path
from firstsight.functions.frames import union_by_name
from firstsight.functions.names import company_account, is_named
from firstsight.functions.times import event_day, is_within_lateness_limit, slot_number
from firstsight.operators.daily import is_in_daily_baseline, get_new_key_days
from firstsight.operators.joins import null_safe_join
from firstsight.operators.ranking import with_global_row_number
from firstsight.plans.rulebook import ACCOUNT_FIELDS, Rule, RuleBook, load_rulebook
from firstsight.plans.scans import (
    RULE_KEY,
    RULE_SCOPE,
    scan_rule_rows,
    scan_rule_rows_by_source,
    with_rule_details,
)
from firstsight.plans.validation import AGGREGATE, LISTLIKE
from firstsight.scratch import materialize, make_scratch_path
from firstsight.settings import DEFAULT_DOMAINS, Domains
from firstsight.sinks.tables import write_and_reload

ACCOUNT_DAY_KEY = ["account", "event_day"]
ALERT_COLUMNS = [*RULE_SCOPE, "event_day", "actor"]
# Maturity is log2 of a product's days of history, capped at this value. Aggregate rules need no history.
MAX_MATURITY = 3
SLOT_DURATION = timedelta(minutes=5)


def _detect_new_keys(rulebook: RuleBook) -> DataFrame:
    """Return one alert per new key and day. If the target is not an account, use the key's first event's account."""

    def get_account_fields(rule: Rule) -> list[str]:
        return [
            name
            for name in ACCOUNT_FIELDS
            if name in (*rule.key_fields, *rule.context_fields)
        ]

    account_rules = rulebook.where(lambda rule: rule.targets_an_account)
    account_alerts = with_rule_details(
        get_new_key_days(scan_rule_rows(account_rules, ALL_TIME), RULE_KEY),
        account_rules,
    )
    other_rules = rulebook.where(
        lambda rule: not rule.targets_an_account and get_account_fields(rule)
    )
    other_rules = replace(
        other_rules,
        rules=[
            replace(rule, context_fields=get_account_fields(rule)[:1])
            for rule in other_rules.rules
        ],
    )
    first_event = F.min(
        when(
            is_within_lateness_limit(),
            struct("ts", col("context_values")[0].alias("actor")),
        )
    )
    other_alerts = get_new_key_days(
        scan_rule_rows_by_source(other_rules, lambda _: [ALL_TIME]),
        RULE_KEY,
        first_event["actor"].alias("actor"),
    )
    return (
        union_by_name(
            [account_alerts.withColumnRenamed("target_value", "actor"), other_alerts]
        )
        .where("timely")
        .select(ALERT_COLUMNS)
    )


def _detect_bursts(rulebook: RuleBook) -> DataFrame:
    """Return one alert per time slot in which an account reaches a rule's threshold.

    Rules with other targets, such as an address that tries many accounts, are skipped because their alerts cannot be
    attributed to a single account.
    """
    rulebook = rulebook.where(lambda rule: rule.targets_an_account)
    events = with_rule_details(
        scan_rule_rows(rulebook, ALL_TIME).where(is_within_lateness_limit()), rulebook
    )
    group_cols = [
        *RULE_SCOPE,
        event_day(),
        col("target_value").alias("actor"),
        slot_number(col("ts"), SLOT_DURATION),
        "threshold",
    ]
    slot_counts = events.groupBy(group_cols).agg(
        count_distinct("key_values").alias("recent_keys")
    )
    return slot_counts.where("recent_keys >= threshold").select(ALERT_COLUMNS)


def _compute_baseline_maturity(rulebook: RuleBook) -> DataFrame:
    """Compute the ``maturity`` of each rule, product and day with a non-empty baseline."""
    rule_days = (
        scan_rule_rows(rulebook, ALL_TIME)
        .groupBy(*RULE_SCOPE, event_day())
        .agg(F.min("ts").alias("first_arrival"))
    )
    history_days = datediff(
        "event_day", F.min("event_day").over(Window.partitionBy(RULE_SCOPE))
    )
    maturity = least(
        floor(log2(greatest(history_days, lit(1)) + 0.5)), lit(MAX_MATURITY)
    )
    maturity_df = rule_days.withColumns(
        {
            "warm": is_in_daily_baseline(RULE_SCOPE, until="event_day"),
            "maturity": maturity,
        }
    )
    return maturity_df.where("warm").select(*RULE_SCOPE, "event_day", "maturity")


def count_daily_anomalies(rulebook: RuleBook, domains: Domains) -> DataFrame:
    """Count the ``anomalies`` each list-like or aggregate rule would raise per account-day, with their ``maturity``.

    The broadcast side has one row per rule, product and day.
    """
    listlike_rules = rulebook.only(LISTLIKE)
    new_keys = _detect_new_keys(listlike_rules).join(
        broadcast(_compute_baseline_maturity(listlike_rules)),
        [*RULE_SCOPE, "event_day"],
    )
    alerts = union_by_name(
        [
            new_keys,
            _detect_bursts(rulebook.only(AGGREGATE)).withColumn(
                "maturity", lit(MAX_MATURITY)
            ),
        ]
    )
    counts = alerts.groupBy(
        company_account("actor", domains).alias("account"), "event_day", "anomaly_code"
    )
    counts = counts.agg(
        count("*").alias("anomalies"), F.min("maturity").alias("maturity")
    )
    return materialize(counts, "anomaly-counts").where(is_named(col("account")))


def compute_volume_surprisal(counts: DataFrame) -> DataFrame:
    """Compute the surprisal (``volume_bits``) of reaching each anomaly count, per rule and maturity, given it fires."""
    window = Window.partitionBy("anomaly_code", "maturity")
    tail_probability = F.sum("count").over(window.orderBy(desc("anomalies"))) / F.sum(
        "count"
    ).over(window)
    histogram = counts.groupBy("anomaly_code", "maturity", "anomalies").count()
    return histogram.withColumn("volume_bits", log2(1 / tail_probability)).drop("count")


def compute_rule_mix_surprisal(account_days: DataFrame) -> DataFrame:
    """Compute the surprisal (``mix_bits``) of each exact set of ``rule_codes`` on an account-day, per maturity."""
    totals = account_days.groupBy("maturity").agg(count("*").alias("total"))
    mix_counts = (
        account_days.groupBy("maturity", "rule_codes")
        .count()
        .join(broadcast(totals), "maturity")
    )
    return mix_counts.select(
        "maturity", "rule_codes", log2(col("total") / col("count")).alias("mix_bits")
    )


def rank_account_days(counts: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save both model factors from materialized ``counts``, then score and rank every account-day."""
    volume_surprisal = write_and_reload(
        compute_volume_surprisal(counts), child_path(model_dir, "volumes")
    )
    account_days = (
        null_safe_join(
            counts, volume_surprisal, ["anomaly_code", "maturity", "anomalies"]
        )
        .groupBy(ACCOUNT_DAY_KEY)
        .agg(
            F.sum("anomalies").alias("anomalies"),
            sort_array(collect_set("anomaly_code")).alias("rule_codes"),
            max_by("anomaly_code", struct("volume_bits", "anomaly_code")).alias(
                "leading_rule"
            ),
            F.sum("volume_bits").alias("volume_bits"),
            F.min("maturity").alias("maturity"),
        )
    )
    account_days = materialize(account_days, "account-days")
    mix_surprisal = write_and_reload(
        compute_rule_mix_surprisal(account_days), child_path(model_dir, "mixes")
    )
    scored = null_safe_join(
        account_days, mix_surprisal, ["maturity", "rule_codes"]
    ).select(
        *ACCOUNT_DAY_KEY,
        "anomalies",
        "rule_codes",
        "leading_rule",
        F.round(col("mix_bits") + col("volume_bits"), 6).alias("score"),
    )
    return with_global_row_number(
        scored, [desc("score"), *ACCOUNT_DAY_KEY], "outlier_rank"
    )


def account_day_outliers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    domains: Domains = DEFAULT_DOMAINS,
) -> DataFrame:
    """Rank account-days with anomalies, most unusual first, listing their rules and the top contributing rule."""
    counts = count_daily_anomalies(load_rulebook(spark, data_dir), domains)
    return rank_account_days(
        counts, output or make_scratch_path(spark, "outlier-model")
    )
