"""Tests for the detection job's output, persisted state and failure recovery."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.detection.backfill import novelty_backfill
from firstsight.detection.cases import CaseTable
from firstsight.detection.job import DetectionJob, find_anomalies
from firstsight.detection.runs import anomaly_sink_routing, mail_new_recipients
from firstsight.detection.standard_rules import MAIL_CONTEXT, NEW_RECIPIENT
from firstsight.functions.frames import create_local_df, build_string_schema
from firstsight.plans.rulebook import RuleBook
from firstsight.plans.validation import AGGREGATE
from firstsight.sinks.anomalies import AnomalyTable, expand_rule_fields
from firstsight.sinks.marks import WatermarkTable
from firstsight.sources.feeds import MAIL, MAIL_PAIR
from firstsight.sources.marks import WATERMARK_KEY, parse_watermarks
from firstsight.sources.stores import FolderStore
from firstsight.triage.overview import anomaly_feed_newest_first
from tests.compare import sort_rows, collect_rows
from tests.tables import at, make_mail_event, logon, make_product_config

BASELINE_EVENT = make_mail_event("03-10 09:00", "ann", "bob")
MAIL_WATERMARK_KEY = (MAIL.database, MAIL.table)


def make_mail_rulebook(spark, site, rule=NEW_RECIPIENT):
    return RuleBook.of_one_rule(FolderStore(spark, site.path), rule, MAIL)


def test_new_pairs_include_context_from_their_earliest_row(spark, site):
    site.add(
        "mail_tracking",
        [
            BASELINE_EVENT,
            make_mail_event("03-10 09:00", None, "bob", end_time=None),
            make_mail_event(
                "11:55", "ann", "bob", message_id="known pair of the same sender"
            ),
            make_mail_event("11:56", None, "bob", message_id="known null"),
            make_mail_event("11:56", "bob", "ann", message_id="reply"),
            make_mail_event("11:56", None, "cy", message_id="new null"),
            make_mail_event(
                "11:56", "ann", "cy", message_id="too late", end_time=at("03-30 12:00")
            ),
            make_mail_event(
                "11:57", "ann", "cy", message_id="greater id", record_id=-1
            ),
            *[
                make_mail_event(
                    "11:57", "ann", "cy", message_id="smallest id", record_id=-2
                )
            ]
            * 2,
            make_mail_event("11:58", "ann", "dee", event_id="DELIVER"),
        ],
    )
    assert collect_rows(
        mail_new_recipients(spark, site.path), *MAIL_PAIR, "message_id", "ts"
    ) == [
        ("ann", "cy", "smallest id", at("11:57")),
        ("bob", "ann", "reply", at("11:56")),
        (None, "cy", "new null", at("11:56")),
    ]


def test_rerun_is_idempotent_and_ids_are_deterministic(spark, site, output):
    site.add(
        "mail_tracking",
        [
            BASELINE_EVENT,
            make_mail_event("11:56", "ann", "cy"),
            make_mail_event("11:56", "ann", None),
        ],
    )
    first_ids, rerun_ids = (
        collect_rows(mail_new_recipients(spark, site.path, output=output), "uuid")
        for _ in range(2)
    )
    assert (
        first_ids
        == rerun_ids
        == collect_rows(mail_new_recipients(spark, site.path), "uuid")
    )
    assert len(set(first_ids)) == 2


@pytest.mark.parametrize(
    "only_row",
    [BASELINE_EVENT, make_mail_event("11:56", "ann", "cy")],
    ids=["nothing recent", "no baseline"],
)
def test_empty_result_preserves_columns(spark, site, only_row):
    anomalies_df = mail_new_recipients(
        spark, site.add("mail_tracking", [only_row]).path
    )
    assert anomalies_df.isEmpty()
    assert anomalies_df.columns == [*MAIL_PAIR, *MAIL_CONTEXT, "ts", "anomaly", "uuid"]


def test_threshold_counts_distinct_keys_including_those_in_baseline(spark, site):
    recent_pairs = [
        ("ann", "bob"),
        ("ann", None),
        (None, "bob"),
        (None, "cy"),
        ("dee", "bob"),
        ("dee", "bob"),
    ]
    site.add(
        "mail_tracking",
        [BASELINE_EVENT, *(make_mail_event("11:56", *pair) for pair in recent_pairs)],
    )
    rulebook = make_mail_rulebook(
        spark, site, replace(NEW_RECIPIENT, kind=AGGREGATE, threshold=2)
    )
    anomalies_df = find_anomalies(rulebook, DEFAULT_CLOCK).anomalies
    assert collect_rows(
        anomalies_df, "target_value", "recent_keys", "baseline_keys"
    ) == [("ann", 2, 1), (None, 2, 0)]


def test_run_resumes_from_watermark_and_empty_run_does_not_advance_it(
    spark, site, output
):
    def run_at(run_time):
        return DetectionJob.in_folder(make_mail_rulebook(spark, site), output).run(
            RunClock(at(run_time))
        )

    site.add("mail_tracking", [BASELINE_EVENT])
    assert run_at("09:00") == {}
    site.add(
        "mail_tracking",
        [
            make_mail_event("09:54", "ann", "too early"),
            make_mail_event("09:58:00.000001", "ann", "cy"),
        ],
    )
    assert run_at("10:00") == {MAIL_WATERMARK_KEY: at("09:58:00.000001")}
    site.add(
        "mail_tracking",
        [
            make_mail_event("09:58:00.000001", "ann", "at the mark"),
            make_mail_event("10:20", "ann", "dee"),
        ],
    )
    assert run_at("11:00") == run_at("04-02 11:00") == {MAIL_WATERMARK_KEY: at("10:20")}

    stored_df = expand_rule_fields(
        DetectionJob.in_folder(make_mail_rulebook(spark, site), output).sink.read(),
        NEW_RECIPIENT,
    )
    expected = [("at the mark", at("11:00")), ("cy", at("10:00")), ("dee", at("11:00"))]
    assert collect_rows(stored_df, "recipient_address", "run_time") == expected


@pytest.mark.parametrize(
    ("owner", "step"), [(AnomalyTable, "write"), (WatermarkTable, "advance")]
)
def test_retry_after_failure_writes_anomalies_exactly_once(
    spark, site, output, monkeypatch, owner, step
):
    site.add("mail_tracking", [BASELINE_EVENT, make_mail_event("11:56", "ann", "cy")])
    job = DetectionJob.in_folder(make_mail_rulebook(spark, site), output)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(owner, step, Mock(side_effect=OSError))
        job.run(DEFAULT_CLOCK)
    assert job.marks.load() == {}
    assert job.run(DEFAULT_CLOCK) == {MAIL_WATERMARK_KEY: at("11:56")}
    assert collect_rows(job.sink.read(), "key_values") == [(["ann", "cy"],)]


def test_parse_watermarks_returns_latest_valid_timestamp(spark):
    # Synthetic watermark file contents, most of them intentionally malformed.
    contents_by_table = {
        "mail": [
            '{"last_occurrence":"2025-03-31T07:00:00.000001Z"}',
            '{"last_occurrence":"2025-03-31T09:00+03:00"}',
        ],
        "logons": [
            '{"last_occurrence":"2025-03-30T10:00-05:00"}\n',
            '{"last_occurrence":"2025-03-31T11:',
        ],
        "vpn": [
            "",
            "{}",
            '{"last_occurrence":"2025-13-01T00:00:00Z"}',
            '{"last_occurrence":"2025"}',
        ],
    }
    rows = [
        ("events", table, text)
        for table, contents in contents_by_table.items()
        for text in contents
    ]
    watermarks = parse_watermarks(
        create_local_df(spark, rows, build_string_schema([*WATERMARK_KEY, "file_text"]))
    )
    assert watermarks == {
        ("events", "mail"): at("10:00:00.000001"),
        ("events", "logons"): at("03-30 18:00"),
    }


def test_routes_anomalies_to_shared_destination_or_unrouted_fallback(
    spark, site, output
):
    rules = [
        "Logons;L1;Pair;;listlike;duser,dhost;duser;duser,dhost;found;shared;",
        "Logons;L2;Host;;listlike;dhost;dhost;dhost,duser;found;shared;",
        "Logons;it's;Account;;listlike;duser;duser;duser;found;;",
    ]
    site.configure(
        rules,
        realtime={
            "Logons": {"Desks": make_product_config("events", windows_logons={})}
        },
    )
    site.add(
        "windows_logons",
        [logon("03-10 09:00", "ann", "h1"), logon("11:56", "bob", "h2")],
    )
    for _ in range(2):
        counts_df = anomaly_sink_routing(spark, site.path, output=output)
    expected = [
        ("found.shared", "L1", 1),
        ("found.shared", "L2", 1),
        ("unrouted", "it's", 1),
    ]
    assert (
        collect_rows(counts_df, "destination", "anomaly_code", "anomalies") == expected
    )
    shared_df = spark.read.parquet(f"{output}/found.shared").select(
        "anomaly", "key_values", "context_values"
    )
    assert collect_rows(shared_df) == [
        ("Host", ["h2"], ["bob"]),
        ("Pair", ["bob", "h2"], []),
    ]


def test_feed_export_is_complete_and_sorted_across_part_files(
    spark, odd_dir, output, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    feed_df = anomaly_feed_newest_first(spark, odd_dir, output=output)
    part_files = sorted(Path(output).glob("part-*.json"))
    records = [
        json.loads(line)
        for file in part_files
        for line in file.read_bytes().splitlines()
    ]
    assert len(part_files) > 1
    assert [record["feed_position"] for record in records] == list(
        range(1, len(records) + 1)
    )
    exported_rows = [
        (
            record["feed_position"],
            record["key_values"],
            datetime.fromisoformat(record["ts"]),
        )
        for record in records
    ]
    assert sort_rows(exported_rows) == collect_rows(
        feed_df, "feed_position", "key_values", "ts"
    )


def test_case_upsert_is_idempotent(spark, output):
    case_table = CaseTable(spark, output, ["key"])
    schema = "key string, first_ts timestamp_ntz, last_ts timestamp_ntz, records bigint"
    rows_by_run_time = {
        "09:00": [(None, at("08:00"), at("08:30"), 2)],
        "10:00": [(None, at("09:10"), at("09:20"), 3)],
    }
    for run_time in ("09:00", "09:00", "10:00", "09:00", "10:00"):
        case_table.upsert(
            create_local_df(spark, rows_by_run_time[run_time], schema), at(run_time)
        )
    assert collect_rows(case_table.read()) == [
        (None, at("09:00"), at("10:00"), 2, at("08:00"), at("09:20"), 5)
    ]


def test_single_day_backfill_overwrites_only_that_day(spark, site, output):
    site.add(
        "mail_tracking",
        [
            BASELINE_EVENT,
            make_mail_event("03-12 09:00", "ann", "cy"),
            make_mail_event("03-14 09:00", "ann", "dee"),
        ],
    )
    novelty_backfill(spark, site.path, output)
    site.add(
        "mail_tracking",
        [
            make_mail_event("03-11 09:00", "ann", "cy"),
            make_mail_event("03-11 09:00", "ann", "dee"),
        ],
    )
    stored_df = novelty_backfill(spark, site.path, output, day=date(2025, 3, 12))
    assert collect_rows(stored_df, "event_day", "recipient_address") == [
        (date(2025, 3, 14), "dee")
    ]
