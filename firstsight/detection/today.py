"""All anomalies since midnight, used as the input for triage and tuning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct

from firstsight.clock import RunClock
from firstsight.functions.frames import union_by_name
from firstsight.functions.times import slot_start
from firstsight.operators.novelty import get_new_keys_today
from firstsight.plans.rulebook import RuleBook
from firstsight.plans.scans import (
    RULE_KEY,
    RULE_SCOPE,
    scan_rule_rows,
    with_rule_details,
    drop_products_without_baseline,
)
from firstsight.plans.validation import AGGREGATE, LISTLIKE


def find_todays_anomalies(rulebook: RuleBook, clock: RunClock) -> DataFrame:
    """Return one row per rule, product and key that is new today, with its earliest ``ts`` and rule details."""
    rulebook = drop_products_without_baseline(rulebook.only(LISTLIKE), clock.baseline)
    return with_rule_details(
        get_new_keys_today(
            scan_rule_rows(rulebook, clock.baseline, clock.today), RULE_KEY, clock
        ),
        rulebook,
    )


def find_todays_bursts(rulebook: RuleBook, clock: RunClock) -> DataFrame:
    """Return one row per aggregate rule, product, actor and ``slot_start`` that reached the threshold today."""
    rulebook = rulebook.only(AGGREGATE)
    window_start = slot_start(col("ts"), clock.recent_length).alias("slot_start")
    return (
        with_rule_details(scan_rule_rows(rulebook, clock.today), rulebook)
        .groupBy(
            *RULE_SCOPE,
            "target_value",
            window_start,
            "target_field",
            "anomaly",
            "threshold"
        )
        .agg(count_distinct("key_values").alias("recent_keys"), F.min("ts").alias("ts"))
        .where(col("recent_keys") >= col("threshold"))
        .withColumns(
            {"key_fields": array("target_field"), "key_values": array("target_value")}
        )
    )


def find_todays_alerts(rulebook: RuleBook, clock: RunClock) -> DataFrame:
    """Return today's alerts for both rule types, without context. ``slot_start`` is null for never-seen keys."""
    return union_by_name(
        [
            find_todays_anomalies(rulebook.without_context(), clock),
            find_todays_bursts(rulebook, clock),
        ]
    )
