"""Test physical plan properties that results on small tables would not reveal."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from firstsight.baselines.month_tables import (
    NIGHTLY_BUILD_TIME,
    MonthStore,
    build_month_tables,
)
from firstsight.clock import DEFAULT_CLOCK, filter_by_periods
from firstsight.detection.job import find_anomalies
from firstsight.detection.matchers import MATCHERS
from firstsight.detection.today import find_todays_anomalies
from firstsight.functions.times import timestamp_ntz_lit, with_time_index
from firstsight.operators.joins import BROADCAST_FILTER_LIMIT, null_safe_join
from firstsight.plans.rulebook import load_rulebook
from firstsight.plans.validation import LISTLIKE
from tests.compare import get_query_plan, collect_rows
from tests.tables import at


@pytest.fixture
def book(spark, odd_dir, session_settings):
    """Load a rulebook with automatic broadcast joins disabled."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return load_rulebook(spark, odd_dir)


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*/{table}\.parquet", node)
    ]


def test_all_rules_share_one_pruned_scan_per_source_and_one_shuffle(book):
    plan = get_query_plan(find_todays_anomalies(book, DEFAULT_CLOCK))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert len(find_table_scans(plan, "windows_logons")) == 1
    (mail_scan,) = find_table_scans(plan, "mail_tracking")
    assert re.search(
        r"PushedFilters: .*In\(event_id.*GreaterThanOrEqual\(ts,2025-02-28T12:00\)",
        mail_scan,
    )
    assert "message_id" not in mail_scan


@pytest.mark.parametrize("kind", MATCHERS)
def test_detection_prefilters_baseline_by_recent_keys_before_shuffle(book, kind):
    mail_rules = book.only(kind).where(lambda rule: rule.anomaly_class == "Mail")
    plan = get_query_plan(find_anomalies(mail_rules, DEFAULT_CLOCK).anomalies)
    assert (
        plan.count("BroadcastHashJoin LeftSemi")
        == len(find_table_scans(plan, "mail_tracking"))
        == 1
    )
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)
    assert not any(
        "message_id" in scan or "end_time" in scan
        for scan in find_table_scans(plan, "mail_tracking")
    )


def test_all_sources_reuse_one_broadcast_of_recent_keys(book):
    anomalies_df = find_anomalies(book.only(LISTLIKE), DEFAULT_CLOCK).anomalies
    anomalies_df.collect()
    executed_plan = get_query_plan(anomalies_df).partition("== Initial Plan ==")[0]
    assert (
        executed_plan.count("ReusedExchange")
        >= executed_plan.count("BroadcastHashJoin LeftSemi") - 1
        > 0
    )


@pytest.mark.parametrize("filter_limit", [BROADCAST_FILTER_LIMIT, 1])
def test_backlog_above_broadcast_hash_limit_returns_same_result(
    book, monkeypatch, filter_limit
):
    book = book.where(lambda rule: rule.anomaly_class == "Logons")
    expected = collect_rows(find_anomalies(book, DEFAULT_CLOCK).anomalies)
    monkeypatch.setattr("firstsight.operators.joins.BROADCAST_HASH_LIMIT", 1)
    monkeypatch.setattr(
        "firstsight.operators.joins.BROADCAST_FILTER_LIMIT", filter_limit
    )
    anomalies_df = find_anomalies(book, DEFAULT_CLOCK).anomalies
    assert "BroadcastHashJoin LeftSemi" not in get_query_plan(anomalies_df)
    assert collect_rows(anomalies_df) == expected


def test_month_table_avoids_raw_history_scan(book, output):
    book, month_store = book.where(
        lambda rule: rule.anomaly_class == "Groups"
    ), MonthStore.under(book.spark, output)
    build_month_tables(book, DEFAULT_CLOCK.at(NIGHTLY_BUILD_TIME), month_store)
    assert find_table_scans(
        get_query_plan(find_anomalies(book, DEFAULT_CLOCK).anomalies), "group_actions"
    )
    assert not find_table_scans(
        get_query_plan(
            find_anomalies(book, DEFAULT_CLOCK, months=month_store).anomalies
        ),
        "group_actions",
    )


def test_time_index_enables_skipping_older_files(spark, output, session_settings):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    ts = timestamp_ntz_lit(at("03-30 12:00")) + col("id") * lit(timedelta(seconds=1))
    hourly_partitioned_df = spark.range(0, 24 * 3600, numPartitions=24).select(
        ts.alias("ts"), ts.alias("end_time")
    )
    with_time_index(hourly_partitioned_df).write.partitionBy("event_day").parquet(
        output
    )

    recent_df = filter_by_periods(spark.read.parquet(output), DEFAULT_CLOCK.recent)
    assert len(recent_df.collect()) == 300
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 3600


def test_skew_join_splits_hot_key_when_joining_per_key_counts(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_query_plan(joined_df)
