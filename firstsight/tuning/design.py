"""Evaluate candidate rule keys and identify redundant rules."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    grouping_id,
    isnull,
    sort_array,
    try_divide,
    when,
)

from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.detection.today import find_todays_anomalies
from firstsight.functions.frames import drop_null_rows, create_local_df
from firstsight.operators.novelty import summarize_key_presence
from firstsight.plans.rulebook import load_rulebook
from firstsight.sources.feeds import WINDOWS_EVENTS

LOGON_FIELDS = (
    "attacker_address",
    "attacker_user_name",
    "device_host",
    "logon_type",
    "target_address",
    "target_user_name",
)


def measure_candidate_key_noise(
    events: DataFrame, fields: Sequence[str], max_fields: int, clock: RunClock
) -> DataFrame:
    """Count baseline keys, today's keys and new keys for every combination of up to ``max_fields`` fields.

    Events are pre-aggregated by all fields before being expanded into grouping sets.
    """
    candidates = [
        key_fields
        for num_fields in range(1, max_fields + 1)
        for key_fields in combinations(fields, num_fields)
    ]
    keys = (
        summarize_key_presence(events, fields, clock.baseline, clock.today)
        .groupingSets(candidates, *fields)
        .agg(
            grouping_id().alias("set_id"),
            F.min("ts").alias("ts"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    counts = keys.groupBy("set_id").agg(
        count("last_seen").alias("baseline_keys"),
        count("ts").alias("today_keys"),
        count_if(isnull("last_seen")).alias("new_keys"),
    )

    def get_grouping_id(key_fields: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(fields))
            if name not in key_fields
        )

    candidate_rows = [
        (get_grouping_id(key_fields), ",".join(key_fields)) for key_fields in candidates
    ]
    report = create_local_df(
        events.sparkSession, candidate_rows, "set_id bigint, candidate string"
    ).join(counts, "set_id", "left")
    return (
        report.fillna(0)
        .drop("set_id")
        .withColumn("novelty_rate", try_divide("new_keys", "today_keys"))
    )


def candidate_key_novelty(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Measure how noisy a rule would be today for each candidate key of one to three logon fields."""
    return measure_candidate_key_noise(
        WINDOWS_EVENTS.read(spark, data_dir), LOGON_FIELDS, 3, clock
    )


def rule_overlap(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the Jaccard similarity of today's flagged actors for each pair of rules that share an actor.

    Actors are first counted per set of rules that flag them. Pairs are generated only from the rules in each set,
    never from anomalies or actors, so the fan-out is bounded by the size of the rule file.
    """
    anomalies = drop_null_rows(
        find_todays_anomalies(load_rulebook(spark, data_dir), clock), ["target_value"]
    )
    rule_sets = anomalies.groupBy("target_value").agg(
        sort_array(collect_set("anomaly_code")).alias("codes")
    )
    shared_counts = (
        rule_sets.groupBy("codes")
        .count()
        .withColumn("code_a", explode("codes"))
        .withColumn(
            "code_b", explode(F.filter("codes", lambda code: code >= col("code_a")))
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("shared_actors"))
    )
    rule_actor_count = F.max(when(col("code_a") == col("code_b"), col("shared_actors")))
    pair_counts = shared_counts.select(
        "code_a",
        "code_b",
        rule_actor_count.over(Window.partitionBy("code_a")).alias("actors_a"),
        rule_actor_count.over(Window.partitionBy("code_b")).alias("actors_b"),
        "shared_actors",
    )
    union_size = col("actors_a") + col("actors_b") - col("shared_actors")
    return pair_counts.where(col("code_a") < col("code_b")).withColumn(
        "jaccard", col("shared_actors") / union_size
    )
