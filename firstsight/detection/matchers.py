"""Matchers that detect anomalies in recent keys, one per rule type."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct

from firstsight.baselines.known import BASELINE_KEY, Baselines
from firstsight.operators.joins import null_safe_join, prefilter_by_keys
from firstsight.operators.novelty import filter_unseen_keys
from firstsight.plans.scans import RULE_KEY, with_rule_details
from firstsight.plans.validation import AGGREGATE, LISTLIKE


@dataclass(frozen=True)
class RecentKeys:
    """Keys read by one run: ``size`` rows, one per rule, source, key and period, each with its ``earliest`` event."""

    rows: DataFrame
    size: int


def match_never_seen(recent: RecentKeys, baselines: Baselines) -> DataFrame:
    """Return keys missing from the baseline, each with the context of its earliest event.

    Products with no baseline are treated as cold starts and produce no anomalies.
    """
    candidates = baselines.assign(recent.rows).where(~col("cold_start"))
    unseen_keys = filter_unseen_keys(
        candidates, baselines.keys(), BASELINE_KEY, at_most=recent.size
    )
    deduped_keys = unseen_keys.groupBy(*RULE_KEY, "period_start", "baseline_from").agg(
        F.min("earliest").alias("earliest")
    )
    return with_rule_details(deduped_keys, baselines.book).select("*", "earliest.*")


def match_threshold(recent: RecentKeys, baselines: Baselines) -> DataFrame:
    """Return actors whose distinct key count in a period reaches the rule's threshold, with their baseline count."""
    actor_key = ["baseline_no", "anomaly_code", "target_value"]
    empty_context = dict.fromkeys(
        ["context_fields", "context_values"], array().cast("array<string>")
    )
    flagged_actors = (
        with_rule_details(baselines.assign(recent.rows), baselines.book)
        .groupBy(
            *actor_key,
            "product",
            "period_start",
            "target_field",
            "anomaly",
            "threshold",
            "baseline_from"
        )
        .agg(
            count_distinct("key_values").alias("recent_keys"),
            F.min("earliest.ts").alias("ts"),
        )
        .where(col("recent_keys") >= col("threshold"))
    )
    baseline_keys = prefilter_by_keys(
        with_rule_details(baselines.keys(), baselines.book),
        flagged_actors,
        actor_key,
        at_most=recent.size,
    )
    baseline_counts = baseline_keys.groupBy(actor_key).agg(
        count_distinct("key_values").alias("baseline_keys")
    )
    return (
        null_safe_join(flagged_actors, baseline_counts, actor_key, "left")
        .fillna({"baseline_keys": 0})
        .withColumns(
            {
                "key_fields": array("target_field"),
                "key_values": array("target_value"),
                **empty_context,
            }
        )
    )


MATCHERS = {LISTLIKE: match_never_seen, AGGREGATE: match_threshold}
