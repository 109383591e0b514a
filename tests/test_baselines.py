"""Tests for building month tables, running detection against them, and maintaining stored baselines."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from firstsight.baselines.daily_summaries import baseline_daily_partials
from firstsight.baselines.edits import (
    BaselineMismatchError,
    baseline_purge_malicious,
    backfill_missing_columns,
)
from firstsight.baselines.month_tables import (
    MonthStore,
    build_month_tables,
    read_stored_builds,
)
from firstsight.baselines.refresh import (
    DEFAULT_ROLL_FORWARD_CLOCK,
    baseline_roll_forward,
)
from firstsight.clock import DEFAULT_CLOCK, RunClock, filter_by_periods
from firstsight.detection.job import find_anomalies
from firstsight.detection.standard_rules import NEW_HOST
from firstsight.operators.novelty import occurrences
from firstsight.plans.rulebook import RuleBook
from firstsight.plans.validation import RESERVED_COLUMNS
from firstsight.sinks.anomalies import expand_rule_fields
from firstsight.sinks.tables import VersionedTable
from firstsight.sources.feeds import (
    ACCOUNT_HOST,
    ACCOUNT_HOST_TYPE,
    MAIL_PAIR,
    WINDOWS_EVENTS,
    WINDOWS_LOGONS,
)
from firstsight.sources.stores import FolderStore
from tests.compare import collect_rows
from tests.tables import at, make_mail_event, logon

NIGHTLY_CLOCK = RunClock(at("02:00"))
PREVIOUS_NIGHTLY_CLOCK = RunClock(at("03-30 02:00"))


@pytest.fixture
def months(spark, output):
    return MonthStore.under(spark, output)


def make_logon_rulebook(spark, site, rule=NEW_HOST, feed=WINDOWS_EVENTS):
    return RuleBook.of_one_rule(FolderStore(spark, site.path), rule, feed)


def add_logons(site, **times_by_host):
    rows = [
        logon(time, "ann", host)
        for host, times in times_by_host.items()
        for time in times
    ]
    return site.add("windows_logons", rows)


def detect_new_hosts(rulebook, months):
    anomalies_df = expand_rule_fields(
        find_anomalies(rulebook, DEFAULT_CLOCK, months=months).anomalies,
        rulebook.rules[0],
    )
    return collect_rows(anomalies_df, "device_host", "baseline_from")


def test_baseline_key_expiry_uses_last_occurrence(spark, site, months):
    add_logons(
        site,
        recurring=["02-28 03:00", "03-15 09:00", "11:56"],
        lapsed=["02-28 03:00", "11:56"],
    )
    rulebook = make_logon_rulebook(spark, site)
    build_month_tables(rulebook, NIGHTLY_CLOCK, months)
    assert detect_new_hosts(rulebook, months) == [("lapsed", "month_table")]


def test_source_events_fill_gap_after_missed_nightly_build(spark, site, months):
    add_logons(
        site,
        usual=["03-15 09:00", "11:56"],
        yesterdays=["03-30 09:00", "11:56"],
        new=["11:56"],
    )
    rulebook = make_logon_rulebook(spark, site)
    build_month_tables(rulebook, PREVIOUS_NIGHTLY_CLOCK, months)
    assert detect_new_hosts(rulebook, months) == [("new", "month_table")]


def test_falls_back_to_sources_when_month_table_is_missing_or_lacks_columns(
    spark, site, months
):
    rulebook = make_logon_rulebook(
        spark, add_logons(site, usual=["03-15 09:00", "11:56"], new=["11:56"])
    )
    assert detect_new_hosts(rulebook, months) == [("new", "source")]
    build_month_tables(rulebook, NIGHTLY_CLOCK, months)
    extended_key_rulebook = make_logon_rulebook(
        spark, site, replace(NEW_HOST, key_fields=ACCOUNT_HOST_TYPE)
    )
    assert detect_new_hosts(extended_key_rulebook, months) == [("new", "source")]


def test_empty_month_table_suppresses_all_alerts(spark, site, months):
    rulebook = make_logon_rulebook(spark, add_logons(site, new=["11:56"]))
    build_month_tables(rulebook, NIGHTLY_CLOCK, months)
    assert read_stored_builds(rulebook, NIGHTLY_CLOCK, months).isEmpty()
    assert detect_new_hosts(rulebook, months) == []


def test_failed_build_preserves_previous_build_and_rerun_is_idempotent(
    spark, site, months
):
    rulebook = make_logon_rulebook(spark, add_logons(site, usual=["03-15 09:00"]))
    table = months.table_of(rulebook, NEW_HOST.anomaly_class)
    build_month_tables(rulebook, PREVIOUS_NIGHTLY_CLOCK, months)

    # Simulate a corrupt Parquet file.
    corrupt_file = site.folder / "windows_logons.parquet" / "part-99999.parquet"
    corrupt_file.write_text("made-up content that is no table")
    with pytest.raises(Exception, match="part-99999"):
        build_month_tables(make_logon_rulebook(spark, site), NIGHTLY_CLOCK, months)
    assert table.builds() == [PREVIOUS_NIGHTLY_CLOCK.run_time]

    for _ in range(2):
        build_month_tables(rulebook, NIGHTLY_CLOCK, months)
    assert collect_rows(table.read(), "device_host", "built_at") == [
        ("usual", NIGHTLY_CLOCK.run_time)
    ]
    assert set(table.read().columns) - RESERVED_COLUMNS == set(ACCOUNT_HOST)


def test_incremental_build_reads_only_the_new_day(spark, site, months):
    add_logons(
        site,
        expiring=["02-28 03:00"],
        recurring=["03-15 09:00", "03-30 09:00"],
        new=["00:00"],
    )
    build_month_tables(make_logon_rulebook(spark, site), PREVIOUS_NIGHTLY_CLOCK, months)
    rulebook = make_logon_rulebook(spark, add_logons(site, backdated=["03-15 09:00"]))
    for _ in range(2):
        build_month_tables(rulebook, DEFAULT_CLOCK, months, incremental=True)
    assert collect_rows(
        read_stored_builds(rulebook, DEFAULT_CLOCK, months),
        "carried_values",
        "ts",
        "last_occurrence",
    ) == [
        (["new", "ann"], at("00:00"), at("00:00")),
        (["recurring", "ann"], at("03-15 09:00"), at("03-30 09:00")),
    ]


def test_incremental_build_falls_back_to_full_rebuild_when_sources_change(
    spark, site, months
):
    site.add(
        "windows_logons",
        [
            logon("03-15 09:00", "ann", event_class, event_class_id=event_class)
            for event_class in ("LOGON", "LOGOFF")
        ],
    )
    build_month_tables(
        make_logon_rulebook(spark, site, feed=WINDOWS_LOGONS),
        PREVIOUS_NIGHTLY_CLOCK,
        months,
    )
    rulebook = make_logon_rulebook(spark, site)
    build_month_tables(rulebook, NIGHTLY_CLOCK, months, incremental=True)
    assert read_stored_builds(rulebook, NIGHTLY_CLOCK, months).count() == 2


def test_roll_forward_is_idempotent_and_matches_full_rebuild(spark, site, output):
    add_logons(site, old=["02-27 09:00"], idle=["03-01 09:00"], busy=["03-01 09:00"])
    add_logons(site, busy=["03-26 09:00"], new=["03-27 00:00"])
    changes_df = baseline_roll_forward(spark, site.path, output=output)
    expected_outcomes = {
        "old": "expired",
        "idle": "unchanged",
        "busy": "updated",
        "new": "inserted",
    }
    assert dict(collect_rows(changes_df, "device_host", "outcome")) == expected_outcomes
    assert set(
        collect_rows(baseline_roll_forward(spark, site.path, output=output), "outcome")
    ) == {("unchanged",)}
    rebuilt_df = occurrences(
        filter_by_periods(
            WINDOWS_EVENTS.read(spark, site.path), DEFAULT_ROLL_FORWARD_CLOCK.baseline
        ),
        ACCOUNT_HOST,
    )
    assert collect_rows(VersionedTable(spark, output).read()) == collect_rows(
        rebuilt_df
    )


def test_overwriting_one_daily_summary_preserves_other_days(spark, site, output):
    site.add(
        "mail_tracking",
        [
            make_mail_event("03-10 09:00", "ann", "bob"),
            make_mail_event("03-11 09:00", "ann", "bob"),
        ],
    )
    baseline_daily_partials(spark, site.path, output=output)
    site.add(
        "mail_tracking",
        [
            make_mail_event("03-10 10:00", "ann", "not read"),
            *[make_mail_event("03-11 10:00", "ann", "bob")] * 2,
        ],
    )
    baseline_df = baseline_daily_partials(
        spark, site.path, output=output, day=date(2025, 3, 11)
    )
    assert collect_rows(baseline_df) == [
        ("ann", "bob", at("03-10 09:00"), at("03-11 10:00"), 2, 3)
    ]


def test_backfills_missing_columns_only_if_keys_are_unchanged(spark, site, output):
    events_df = WINDOWS_EVENTS.read(
        spark, add_logons(site, h1=["03-10 09:00"], h2=["03-11 09:00"]).path
    )
    table = VersionedTable(spark, output)
    table.replace(occurrences(events_df, ACCOUNT_HOST))
    with pytest.raises(BaselineMismatchError):
        backfill_missing_columns(
            table, events_df.where(col("device_host") == "h1"), ACCOUNT_HOST_TYPE
        )
    assert "logon_type" not in table.read().columns
    assert backfill_missing_columns(table, events_df, ACCOUNT_HOST_TYPE)
    assert not backfill_missing_columns(table, events_df, ACCOUNT_HOST_TYPE)


def test_purge_deletes_and_audits_pairs_whose_latest_conclusive_verdict_is_malicious(
    spark, site, output
):
    verdicts = {
        None: ["benign", "malicious", "unclear"],
        "cleared": ["malicious", "benign"],
        "unreviewed": [],
    }
    mail_events = [
        make_mail_event("03-10 09:00", "ann", recipient) for recipient in verdicts
    ]
    reviews = [
        (row["record_id"], verdict)
        for row in mail_events
        for verdict in verdicts[row["recipient_address"]]
    ]
    site.add("mail_tracking", mail_events).add(
        "mail_reviews",
        (
            {
                "review_id": review_id,
                "record_id": record_id,
                "reviewed_at": at("09:00"),
                "verdict": verdict,
            }
            for review_id, (record_id, verdict) in enumerate(reviews)
        ),
    )
    for _ in range(2):
        baseline_purge_malicious(spark, site.path, output=output)
    baseline_df = VersionedTable(spark, f"{output}/baseline").read()
    assert collect_rows(baseline_df, "recipient_address") == [
        ("cleared",),
        ("unreviewed",),
    ]
    assert collect_rows(spark.read.parquet(f"{output}/audit"), *MAIL_PAIR) == [
        ("ann", None)
    ]
