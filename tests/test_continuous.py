"""Tests that scheduled detection produces no missing or spurious anomalies, regardless of run times."""

from dataclasses import replace

import pytest

from firstsight.baselines.month_tables import MonthStore, build_month_tables
from firstsight.clock import RunClock
from firstsight.detection.continuous import ContinuousJob
from firstsight.detection.job import DetectionJob, find_anomalies
from firstsight.detection.standard_rules import NEW_RECIPIENT
from firstsight.plans.rulebook import RuleBook
from firstsight.plans.validation import AGGREGATE
from firstsight.sources.feeds import MAIL
from firstsight.sources.stores import FolderStore
from tests.compare import get_query_plan, collect_rows
from tests.tables import at, make_mail_event

BASELINE_EVENT = make_mail_event("03-10 09:00", "ann", "bob")
MASS_MAILING_RULE = replace(NEW_RECIPIENT, kind=AGGREGATE, threshold=3)


def make_mail_rulebook(spark, site, rule=NEW_RECIPIENT):
    return RuleBook.of_one_rule(FolderStore(spark, site.path), rule, MAIL)


def run_and_read_anomalies(job, *run_times, **clock_kwargs):
    for run_time in run_times:
        job.run(RunClock(at(run_time), **clock_kwargs))
    return job.sink.read()


@pytest.mark.parametrize(
    "times", [["03-30 23:55", "00:00", "00:05"], ["03-30 23:55", "03:00", "03:05"]]
)
def test_pairs_just_before_midnight_use_baseline_of_event_day(
    spark, site, output, times
):
    recipient_by_time = {
        "03-30 23:52": "bob",
        "03-30 23:58": "cy",
        "00:00": "dee",
        "00:02": "cy",
        "00:03": "eli",
    }
    site.add(
        "mail_tracking",
        [
            BASELINE_EVENT,
            *(
                make_mail_event(time, "ann", recipient)
                for time, recipient in recipient_by_time.items()
            ),
        ],
    )
    rulebook = make_mail_rulebook(spark, site)
    month_store = MonthStore.under(spark, f"{output}/months")
    build_month_tables(rulebook, RunClock(at("02:00")), month_store)
    stored_df = run_and_read_anomalies(
        ContinuousJob.in_folder(rulebook, output, month_store), *times
    )
    assert collect_rows(stored_df, "key_values", "period_start", "ts") == [
        (["ann", "cy"], at("03-30 00:00"), at("03-30 23:58")),
        (["ann", "dee"], at("03-30 00:00"), at("00:00")),
        (["ann", "eli"], at("00:00"), at("00:03")),
    ]


@pytest.mark.parametrize("kind", [DetectionJob, ContinuousJob])
def test_delayed_run_excludes_unprocessed_rows_from_baseline(spark, site, output, kind):
    site.add(
        "mail_tracking",
        [
            BASELINE_EVENT,
            make_mail_event("11:38", "ann", "bob"),
            make_mail_event("11:45", "ann", "cy"),
        ],
    )
    job = kind.in_folder(make_mail_rulebook(spark, site), output)
    stored_df = run_and_read_anomalies(
        job, "11:40", "12:00", baseline_until="recent_window"
    )
    assert collect_rows(stored_df, "key_values", "ts") == [(["ann", "cy"], at("11:45"))]


def test_boundary_pair_is_reported_once_when_baseline_ends_at_recent_window(
    spark, site
):
    site.add(
        "mail_tracking",
        [
            BASELINE_EVENT,
            make_mail_event("11:55", "ann", "cy"),
            make_mail_event("11:57", "ann", "cy"),
        ],
    )
    clocks = [
        RunClock(at(run_time), baseline_until="recent_window")
        for run_time in ("11:55", "12:00")
    ]
    assert [
        find_anomalies(make_mail_rulebook(spark, site), clock).anomalies.count()
        for clock in clocks
    ] == [1, 0]


@pytest.mark.parametrize(
    "times",
    [["12:00"], ["08:01", "08:05", "12:00"]],
    ids=["catching up", "a slot cut in two"],
)
def test_thresholds_apply_per_tumbling_window_on_any_schedule(
    spark, site, output, times
):
    steady_events = [
        make_mail_event(f"{hour:02}:30", "steady", f"to{hour}") for hour in range(8, 12)
    ]
    burst_events = [
        make_mail_event(time, "bursty", time)
        for time in ("08:00", "08:01", "08:04", "11:56", "11:57", "11:58")
    ]
    site.add("mail_tracking", steady_events + burst_events)
    job = ContinuousJob.in_folder(
        make_mail_rulebook(spark, site, MASS_MAILING_RULE), output
    )
    job.marks.advance({(MAIL.database, MAIL.table): at("08:00")})
    assert set(
        collect_rows(
            run_and_read_anomalies(job, *times),
            "target_value",
            "period_start",
            "ts",
            "recent_keys",
        )
    ) == {
        ("bursty", at("08:00"), at("08:00"), 3),
        ("bursty", at("11:55"), at("11:56"), 3),
    }


def test_last_day_of_idle_source_is_not_reprocessed(spark, site, output):
    site.add(
        "mail_tracking", [BASELINE_EVENT, make_mail_event("03-30 11:58", "ann", "cy")]
    )
    rulebook = make_mail_rulebook(spark, site)
    job = ContinuousJob.in_folder(
        replace(
            rulebook, rules=[NEW_RECIPIENT, replace(MASS_MAILING_RULE, code="wide")]
        ),
        output,
    )
    assert run_and_read_anomalies(job, "03-30 12:00", "09:00").count() == 1
    assert job.find(RunClock(at("09:05"))).days == []


def test_baseline_fills_gap_before_month_table_and_reads_only_its_keys(
    spark, site, output
):
    mail_events = [
        BASELINE_EVENT,
        make_mail_event("02-28 01:30", "ann", "cy"),
        make_mail_event("00:58", "ann", "cy"),
        make_mail_event("00:58", "ann", "dee"),
    ]
    rulebook = make_mail_rulebook(spark, site.add("mail_tracking", mail_events))
    month_store = MonthStore.under(spark, output)
    build_month_tables(rulebook, RunClock(at("03-30 02:00")), month_store)
    anomalies_df = find_anomalies(
        rulebook, RunClock(at("01:00")), months=month_store
    ).anomalies
    assert collect_rows(anomalies_df, "key_values", "baseline_from") == [
        (["ann", "dee"], "month_table")
    ]
    assert "_month_keys/" in get_query_plan(
        anomalies_df
    ) and "_month/" not in get_query_plan(anomalies_df)
