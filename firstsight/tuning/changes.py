"""Preview the impact of a new rule file before it is deployed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, split

from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.detection.today import find_todays_alerts
from firstsight.functions.keys import prepend_key_hash
from firstsight.plans.rulebook import Rule, RuleBook, load_sources
from firstsight.plans.validation import LISTLIKE
from firstsight.session import run_concurrently
from firstsight.sources.stores import read_table

ALERT_KEY = ["anomaly_code", "product", "key_fields", "key_values", "slot_start"]


def _normalize_rule(rule: Rule) -> Rule:
    """Return the rule in canonical form, keeping only what affects which alerts it raises."""
    fields = sorted(rule.key_fields)
    if rule.kind == LISTLIKE:
        return Rule(rule.code, rule.anomaly_class, "", fields, fields[0])
    return Rule(
        rule.code,
        rule.anomaly_class,
        "",
        fields,
        rule.target_field,
        (),
        rule.kind,
        rule.threshold,
    )


def diff_alerts(current: RuleBook, proposed: RuleBook, clock: RunClock) -> DataFrame:
    """Diff today's alerts between two rulebooks with the same sources, labelling each ``added`` or ``removed``.

    Unchanged rules are skipped. Both versions of the changed rules share a single scan.
    """
    old_rules, new_rules = (
        [_normalize_rule(rule) for rule in rulebook.rules]
        for rulebook in (current, proposed)
    )
    changed_rules = [
        replace(rule, code=f"{change} {rule.code}")
        for change, rules, other_rules in (
            ("removed", old_rules, new_rules),
            ("added", new_rules, old_rules),
        )
        for rule in rules
        if rule not in other_rules
    ]
    code_parts = split("anomaly_code", " ", 2)
    alerts = find_todays_alerts(replace(current, rules=changed_rules), clock)
    return (
        alerts.withColumns({"change": code_parts[0], "anomaly_code": code_parts[1]})
        .groupBy(prepend_key_hash(ALERT_KEY))
        .agg(
            F.min("change").alias("change"),
            F.min("ts").alias("ts"),
            count("*").alias("files"),
        )
        .where("files = 1")
        .select(*ALERT_KEY, "change", "ts")
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the alerts that ``proposed_rule_lines`` would add or remove today, without persisting anything."""
    sources = load_sources(spark, data_dir)
    rule_files = [
        read_table(spark, data_dir, name)
        for name in ("rule_lines", "proposed_rule_lines")
    ]
    return diff_alerts(
        *run_concurrently(spark, sources.with_rule_file, rule_files), clock
    )
