"""Test reports and rule changes on datasets small enough to verify by hand."""

from datetime import date

import pytest

from firstsight.clock import RunClock
from firstsight.detection.exemptions import exemption_expiry_preview, rule_exemptions
from firstsight.detection.runs import (
    anomaly_tables_named_columns,
    detect_without_repeats,
)
from firstsight.intake.accounting import source_volume_check
from firstsight.models.outliers import account_day_outliers
from firstsight.sinks.tables import VersionedTable
from firstsight.specs import LIBRARY_ROOT, load_specs
from firstsight.triage.overview import anomalies_by_actor
from firstsight.tuning.backtests import novelty_recurrence
from firstsight.tuning.changes import rule_change_impact
from tests.compare import connect, sort_rows, collect_rows
from tests.tables import at, logon, make_product_config

NEW_HOST_RULE = (
    "Logons;host;New host;;listlike;duser,dhost;duser;duser,dhost;found;logons;"
)
MANY_HOSTS_RULE = "Logons;many;Many hosts;;aggregate;duser,dhost;duser;duser,dhost,logon_type;found;logons;2"
NEW_ROUTE_RULE = (
    "Logons;route;New route;;listlike;saddr,daddr;saddr;saddr,daddr,duser;;;"
)
SOURCES = {"Logons": {"Desks": make_product_config("events", windows_logons={})}}
HISTORICAL_EVENT = logon("03-10 09:00", "ann", "h1")


@pytest.fixture
def morning(site):
    logons = [
        ("09:00", "ann", "h2"),
        ("11:56", "bob", "h1"),
        ("11:57", "bob", "h2"),
        ("11:58", "ann", "h2"),
    ]
    rows = [
        HISTORICAL_EVENT,
        *(logon(*logon_args, logon_type="3") for logon_args in logons),
    ]
    return site.configure([NEW_HOST_RULE, MANY_HOSTS_RULE], realtime=SOURCES).add(
        "windows_logons", rows
    )


def test_suppresses_alert_for_key_seen_earlier_today(spark, morning):
    assert collect_rows(detect_without_repeats(spark, morning.path), "key_values") == [
        (["bob", "h1"],),
        (["bob", "h2"],),
    ]


def test_queue_is_sorted_by_actor_then_newest_first(spark, morning):
    assert collect_rows(
        anomalies_by_actor(spark, morning.path),
        "queue_position",
        "anomaly_code",
        "key_values",
    ) == [
        (1, "host", ["ann", "h2"]),
        (2, "host", ["bob", "h2"]),
        (3, "host", ["bob", "h1"]),
        (4, "many", ["bob"]),
    ]


def test_stored_anomalies_have_class_specific_columns(spark, morning, output):
    assert (
        collect_rows(
            anomaly_tables_named_columns(spark, morning.path, output=output),
            "group_name",
        )
        == [(None,)] * 3
    )
    stored_df = spark.read.parquet(f"{output}/found.logons").where(
        "target_user_name = 'ann'"
    )
    assert collect_rows(stored_df, "device_host", "logon_type") == [("h2", "3")]
    assert "group_name" not in stored_df.columns


def test_active_exemption_with_lowest_id_suppresses_alert(spark, morning, output):
    exemptions = [(1, "host", "bob", at("11:56")), (2, "host", "bob", None)]
    exemptions += [(3, "many", "Bob", None), (4, None, "ann", None)]
    columns = ("exemption_id", "anomaly_code", "actor", "valid_until")
    morning.add(
        "rule_exemptions", (dict(zip(columns, exemption)) for exemption in exemptions)
    )
    assert collect_rows(
        rule_exemptions(spark, morning.path, output=output),
        "key_values",
        "exemption_id",
    ) == [
        (["ann", "h2"], None),
        (["bob", "h1"], 1),
        (["bob", "h2"], 2),
        (["bob"], None),
    ]
    assert collect_rows(spark.read.parquet(f"{output}/anomalies"), "key_values") == [
        (["ann", "h2"],),
        (["bob"],),
    ]
    report_df = VersionedTable(spark, f"{output}/report").read()
    assert collect_rows(report_df, "exemption_id", "hidden_alerts") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_lists_exemptions_expiring_within_a_week_with_alert_counts(spark, morning):
    exemptions = [
        (1, "host", "bob", at("12:00")),
        (2, "host", "ann", at("04-07 12:00")),
        (3, "host", "ann", None),
    ]
    exemptions += [
        (4, "many", "bob", at("11:59")),
        (5, "many", "cy", at("04-01 00:00")),
        (6, "many", None, at("13:00")),
    ]
    columns = ("exemption_id", "anomaly_code", "actor", "valid_until")
    morning.add(
        "rule_exemptions", (dict(zip(columns, exemption)) for exemption in exemptions)
    )
    expiring_df = exemption_expiry_preview(spark, morning.path)
    assert collect_rows(expiring_df, "exemption_id", "alerts_today", "is_renewed") == [
        (1, 2, False),
        (2, 1, True),
        (5, 0, False),
    ]


def test_impact_includes_only_rule_changes_that_alter_alerts(spark, morning):
    reordered_rule = (
        "Logons;host;Renamed;;listlike;dhost,duser;dhost;dhost,duser,saddr;;;"
    )
    added_rule = "Logons;who;New account;;listlike;duser;duser;duser;;;"
    morning.set_rules(
        [reordered_rule, MANY_HOSTS_RULE.replace(";2", ";3"), added_rule, "Logons;cut"],
        "proposed_rule_lines",
    )
    assert collect_rows(rule_change_impact(spark, morning.path)) == [
        (
            "many",
            "Desks",
            ["target_user_name"],
            ["bob"],
            at("11:55"),
            "removed",
            at("11:56"),
        ),
        ("who", "Desks", ["target_user_name"], ["bob"], None, "added", at("11:56")),
    ]
    assert rule_change_impact(
        spark,
        morning.set_rules([MANY_HOSTS_RULE, NEW_HOST_RULE], "proposed_rule_lines").path,
    ).isEmpty()


def test_impact_matches_alert_diff_between_current_and_proposed_rules(
    spark, sample_dir
):
    statements = load_specs(LIBRARY_ROOT)
    alerts_by_key = {}
    for change, table in (("removed", "rule_lines"), ("added", "proposed_rule_lines")):
        with connect(sample_dir) as connection:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(
                "rule_lines"
            )
            validation_rows = connection.sql(statements["rules_validate"]).fetchall()
            valid_rule_kinds = {
                line_no: kind
                for line_no, _, kind, error in validation_rows
                if not error
            }
            parsed_rules = connection.sql(statements["rules_load"]).select(
                "line_no, anomaly_code, key_fields, target_field"
            )
            rules = {
                code: (valid_rule_kinds[line_no], *rest)
                for line_no, code, *rest in parsed_rules.fetchall()
                if line_no in valid_rule_kinds
            }
            for code, product, values, ts, *_ in connection.sql(
                statements["rule_exemptions"]
            ).fetchall():
                kind, fields, target = rules[code]
                slot = (
                    ts.replace(minute=ts.minute // 5 * 5, second=0, microsecond=0)
                    if kind == "aggregate"
                    else None
                )
                key = zip(*sorted(zip([target] if slot else fields, values)))
                alerts_by_key.setdefault((code, product, *key, slot), []).append(
                    (change, ts)
                )
    expected = [
        (code, product, list(fields), list(values), slot, *occurrences[0])
        for (code, product, fields, values, slot), occurrences in alerts_by_key.items()
        if len(occurrences) == 1
    ]
    assert (
        collect_rows(rule_change_impact(spark, sample_dir)) == sort_rows(expected) != []
    )


@pytest.mark.parametrize("time", ["02:00", "12:00"])
def test_recurrence_evaluates_full_day_regardless_of_run_time(spark, site, time):
    logons = [
        ("03-24 01:00", "early"),
        ("03-24 23:00", "late"),
        ("03-24 12:00", "h1"),
        ("03-26 09:00", "late"),
    ]
    site.configure([NEW_HOST_RULE], realtime=SOURCES)
    site.add(
        "windows_logons",
        [HISTORICAL_EVENT, *(logon(ts, "ann", host) for ts, host in logons)],
    )
    assert collect_rows(novelty_recurrence(spark, site.path, RunClock(at(time)))) == [
        ("host", "Desks", 2, 1, 0.5)
    ]


def test_flags_source_volume_far_below_baseline_for_same_hours(spark, site):
    monday_logons = [
        logon(f"03-{day} {time}", "ann", "h1")
        for day in (10, 17, 24)
        for time in ("08:00", "12:00", "15:00")
    ]
    site.configure([NEW_HOST_RULE], realtime=SOURCES).add(
        "windows_logons", [*monday_logons * 2, logon("09:00", "ann", "h1")]
    )
    assert collect_rows(
        source_volume_check(spark, site.path), "today_rows", "usual_rows", "is_low"
    ) == [(1, 4.0, True)]


def test_outliers_skip_first_day_and_count_all_rules_with_account_column(spark, site):
    second_day_logons = [
        logon("03-11 09:00", "ann", "h2"),
        logon("03-11 09:01", "ann", "h1", attacker_address="10.0.0.9"),
    ]
    site.configure(
        [NEW_HOST_RULE, MANY_HOSTS_RULE, NEW_ROUTE_RULE], realtime=SOURCES
    ).add("windows_logons", [HISTORICAL_EVENT, *second_day_logons])
    outliers = collect_rows(
        account_day_outliers(spark, site.path),
        "account",
        "event_day",
        "anomalies",
        "rule_codes",
    )
    assert outliers == [("ann", date(2025, 3, 11), 3, ["host", "many", "route"])]
