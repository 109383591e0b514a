"""Sort and group the anomalies from all rules for review."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    flatten,
    lit,
    size,
    sort_array,
)

from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.detection.job import find_anomalies
from firstsight.detection.today import find_todays_anomalies
from firstsight.functions.frames import drop_null_rows
from firstsight.functions.names import company_account, is_named
from firstsight.functions.times import slot_number
from firstsight.operators.novelty import occurrences
from firstsight.operators.ranking import with_global_row_number
from firstsight.operators.sessions import assign_session_numbers
from firstsight.plans.rulebook import load_rulebook
from firstsight.plans.scans import RULE_KEY
from firstsight.scratch import make_scratch_path
from firstsight.settings import DEFAULT_DOMAINS, Domains
from firstsight.sinks.anomalies import get_review_sort_keys

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def anomaly_feed_newest_first(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Number today's anomalies, newest first, and write them as JSON Lines to the new directory ``output``.

    Reading the files in filename order preserves the feed order.
    """
    anomalies = find_todays_anomalies(load_rulebook(spark, data_dir), clock).select(
        *RULE_KEY, "target_value", "ts"
    )
    feed = with_global_row_number(
        anomalies, get_review_sort_keys("newest"), "feed_position"
    )
    feed.write.options(**JSON_OPTIONS).json(output or make_scratch_path(spark, "feed"))
    return feed


def anomalies_by_actor(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return one run's anomalies from both rule kinds as a numbered review queue, sorted by actor."""
    anomalies = find_anomalies(
        load_rulebook(spark, data_dir).without_context(), clock
    ).anomalies
    queue = anomalies.select("target_value", *RULE_KEY, "anomaly", "ts")
    return with_global_row_number(
        queue, get_review_sort_keys("actor"), "queue_position"
    )


def cross_class_actor_alerts(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    domains: Domains = DEFAULT_DOMAINS,
) -> DataFrame:
    """Return the accounts with anomalies in more than one event class today."""
    rulebook = load_rulebook(spark, data_dir).where(
        lambda rule: rule.targets_an_account
    )
    accounts = (
        find_todays_anomalies(rulebook, clock)
        .groupBy(company_account("target_value", domains).alias("account"))
        .agg(
            size(collect_set("anomaly_class")).cast("long").alias("classes"),
            count("*").alias("anomalies"),
            sort_array(collect_set("anomaly_code")).alias("rule_codes"),
            F.min("ts").alias("first_ts"),
        )
    )
    return accounts.where(is_named(col("account")) & (col("classes") > 1))


def anomaly_incidents(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    max_pause: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize today's anomalies into incidents per actor. A gap longer than ``max_pause`` starts a new incident."""
    anomalies = drop_null_rows(
        find_todays_anomalies(load_rulebook(spark, data_dir), clock), ["target_value"]
    )
    slot_summaries = occurrences(
        anomalies,
        ["target_value", slot_number(col("ts"), max_pause)],
        count("*").alias("anomalies"),
        collect_set("anomaly_code").alias("rule_codes"),
    )
    sessionized = assign_session_numbers(
        slot_summaries, ["target_value"], lambda ts: ts - lit(max_pause), "incident_no"
    )
    incidents = sessionized.groupBy("target_value", "incident_no").agg(
        F.min("first_occurrence").alias("started_at"),
        F.max("last_occurrence").alias("ended_at"),
        F.sum("anomalies").alias("anomalies"),
        sort_array(array_distinct(flatten(collect_set("rule_codes")))).alias(
            "rule_codes"
        ),
    )
    return incidents.drop("incident_no")
