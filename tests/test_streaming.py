"""Streaming jobs give the same result however rows are split into batches, and when a batch is replayed."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firstsight.jobs import JOBS
from firstsight.sinks.tables import VersionedTable, list_superseded_versions
from firstsight.sources.feeds import WINDOWS_EVENTS
from firstsight.specs import LIBRARY_ROOT, load_specs
from firstsight.streaming.job import StreamStore, run_streams_for
from firstsight.streaming.novelty import stream_new_recipients, stream_rolling_novelty
from firstsight.streaming.rulebook import (
    stream_all_rules,
    stream_threshold_rules,
    stream_window_alerts,
)
from firstsight.streaming.summaries import (
    LiveBaseline,
    stream_baseline_upsert,
    stream_five_minute_occurrence,
)
from firstsight.streaming.threshold import stream_sliding_threshold
from tests.compare import assert_matches_sql, get_parquet_mtimes, collect_rows
from tests.tables import make_vpn_event, at, make_mail_event, logon, make_product_config

SPECS = load_specs(LIBRARY_ROOT)
HISTORICAL_EVENT = make_mail_event("03-10 09:00", "ann", "bob")
MAIL_RULE = "Mail;M1;New pair;;listlike;{0};sender_address;{0};;;".format(
    "sender_address,recipient_address"
)
MAIL_SOURCE = {"Mail": {"Hub": make_product_config("events", mail_tracking={})}}
LOGON_RULE = "Logons;L1;New host;;listlike;duser,dhost;duser;duser,dhost;;;"
MAIL_AND_LOGON_SOURCES = {
    **MAIL_SOURCE,
    "Logons": {
        "Desks": make_product_config("events", windows_logons={}),
        "Shells": make_product_config("events", unix_logons={}),
    },
}


def remove_last_checkpoint_commit(output: str) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = Path(output) / "position" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "stream_five_minute_occurrence",
        "stream_baseline_upsert",
        "stream_ingest_routing",
        "stream_sliding_threshold",
        "stream_vpn_logon_match",
    ],
)
def test_out_of_order_and_replayed_batches_match_single_batch_result(
    spark, odd_dir, site, output, name
):
    def add_batch(part_index: int) -> None:
        for table in ("windows_logons", "unix_logons", "vpn_access"):
            site.add(
                table,
                pq.read_table(
                    f"{odd_dir}/{table}.parquet/part-{part_index:05d}.parquet"
                ).to_pylist(),
            )

    add_batch(0)
    JOBS[name](spark, site.path, output=output)
    remove_last_checkpoint_commit(output)
    add_batch(1)
    assert_matches_sql(
        JOBS[name](spark, site.path, output=output), SPECS[name], odd_dir
    )


def test_pair_alerts_once_across_batches_and_restarts(spark, site, output):
    site.add(
        "mail_tracking",
        [
            HISTORICAL_EVENT,
            *(
                make_mail_event("09:00", "ann", recipient, message_id="first")
                for recipient in (None, "bob")
            ),
        ],
    )
    stream_new_recipients(spark, site.path, output=output)
    remove_last_checkpoint_commit(output)
    null_end_time_event = make_mail_event("10:00", "ann", "dee", end_time=None)
    site.add(
        "mail_tracking",
        [
            make_mail_event("08:00", "ann", None),
            make_mail_event("10:00", "ann", "cy", message_id="second"),
            null_end_time_event,
        ],
    )
    alerts_df = stream_new_recipients(spark, site.path, output=output)
    assert collect_rows(alerts_df, "recipient_address", "message_id") == [
        ("cy", "second"),
        (None, "first"),
    ]


def test_out_of_order_rows_extend_anomaly_time_range(spark, site, output):
    site.configure([MAIL_RULE], realtime=MAIL_SOURCE).add(
        "mail_tracking", [HISTORICAL_EVENT, make_mail_event("09:00", "ann", None)]
    )
    stream_all_rules(spark, site.path, output=output)
    remove_last_checkpoint_commit(output)
    site.add(
        "mail_tracking",
        [
            make_mail_event(time, "ann", recipient)
            for time in ("08:00", "10:00")
            for recipient in (None, "bob")
        ],
    )
    anomalies_df = stream_all_rules(spark, site.path, output=output)
    assert collect_rows(anomalies_df) == [
        ("M1", "Hub", ["ann", None], "New pair", at("08:00"), at("10:00"))
    ]


def test_rule_added_between_runs_gets_its_own_baseline(spark, site, output):
    site.configure([MAIL_RULE], realtime=MAIL_SOURCE).add(
        "mail_tracking", [HISTORICAL_EVENT]
    )
    stream_all_rules(spark, site.path, output=output)
    new_rule = (
        "Mail;M2;New sender;;listlike;sender_address;sender_address;sender_address;;;"
    )
    site.set_rules([MAIL_RULE, new_rule]).add(
        "mail_tracking", [make_mail_event("09:00", "ann", "cy")]
    )
    assert collect_rows(
        stream_all_rules(spark, site.path, output=output), "anomaly_code"
    ) == [("M1",)]


@pytest.mark.parametrize(
    "job", [stream_new_recipients, stream_all_rules, stream_window_alerts]
)
def test_stream_without_baseline_emits_no_alerts(spark, site, job):
    site.configure([MAIL_RULE], realtime=MAIL_SOURCE)
    site.add(
        "mail_tracking",
        [make_mail_event("09:00", "ann", "bob"), make_mail_event("10:00", "ann", "cy")],
    )
    assert job(spark, site.path).isEmpty()


def test_stream_restarts_after_its_rules_and_products_change(spark, site, output):
    def run_and_collect_anomalies():
        return collect_rows(
            stream_all_rules(spark, site.path, output=output), "product", "key_values"
        )

    site.configure([MAIL_RULE], realtime=MAIL_AND_LOGON_SOURCES).add(
        "mail_tracking", [HISTORICAL_EVENT, make_mail_event("08:00", "ann", "cy")]
    )
    site.add(
        "windows_logons",
        [logon("03-10 09:00", "ann", "h1"), logon("08:00", "ann", "h2")],
    )
    site.add("unix_logons", [logon("08:00", "ann", "u2")])
    mail_anomaly = ("Hub", ["ann", "cy"])
    logon_anomaly = ("Desks", ["ann", "h2"])
    assert run_and_collect_anomalies() == [mail_anomaly]

    site.set_rules([MAIL_RULE, LOGON_RULE])
    assert run_and_collect_anomalies() == [logon_anomaly, mail_anomaly]

    site.set_rules([LOGON_RULE]).add(
        "mail_tracking", [make_mail_event("09:00", "ann", "no longer watched")]
    )
    site.add("unix_logons", [logon("03-10 09:00", "ann", "u1")]).add(
        "windows_logons", [logon("09:00", "ann", "h3")]
    )
    assert run_and_collect_anomalies() == [
        logon_anomaly,
        ("Desks", ["ann", "h3"]),
        mail_anomaly,
        ("Shells", ["ann", "u2"]),
    ]


def test_window_alerts_include_latest_window_and_lagging_source(spark, site, output):
    def run_and_collect_windows():
        alerts_df = stream_window_alerts(spark, site.path, output=output)
        return collect_rows(alerts_df, "product", "window_start", "last_occurrence")

    site.configure([MAIL_RULE, LOGON_RULE], realtime=MAIL_AND_LOGON_SOURCES).add(
        "unix_logons", []
    )
    site.add(
        "mail_tracking",
        [
            HISTORICAL_EVENT,
            make_mail_event("09:04", "ann", None),
            make_mail_event("09:07", "ann", None),
        ],
    )
    site.add("windows_logons", [logon("03-10 09:00", "ann", "h1")])
    assert run_and_collect_windows() == [
        ("Hub", at("09:00"), at("09:04")),
        ("Hub", at("09:05"), at("09:07")),
    ]
    remove_last_checkpoint_commit(output)
    site.add("windows_logons", [logon("09:04", "ann", "h2")]).add(
        "mail_tracking", [make_mail_event("09:09", "ann", None)]
    )
    lagging_source_alert = ("Desks", at("09:00"), at("09:04"))
    assert run_and_collect_windows() == [
        lagging_source_alert,
        ("Hub", at("09:00"), at("09:04")),
        ("Hub", at("09:05"), at("09:09")),
    ]


def test_stored_summaries_are_merged_and_other_days_are_not_rewritten(
    spark, site, output
):
    site.add(
        "windows_logons",
        [logon("03-10 09:00", "ann", "h1"), logon("09:01", "ann", "h1")],
    )
    stream_five_minute_occurrence(spark, site.path, output)
    mtimes_before = get_parquet_mtimes(output)
    site.add("windows_logons", [logon("09:02", "ann", "h1")])
    stream_five_minute_occurrence(spark, site.path, output)
    remove_last_checkpoint_commit(output)
    stream_five_minute_occurrence(spark, site.path, output)
    summaries_df = VersionedTable(
        spark, f"{output}/summaries", partition_by="part"
    ).read()
    assert collect_rows(summaries_df, "window_start", "row_count") == [
        (at("03-10 09:00"), 1),
        (at("09:00"), 2),
    ]
    (new_file,) = get_parquet_mtimes(output).keys() - mtimes_before.keys()
    assert pq.read_metadata(new_file).num_rows == 1


def test_small_baseline_upsert_is_incremental_and_large_upsert_compacts(
    spark, site, output
):
    def process_batch(time, host_ids):
        site.add(
            "windows_logons",
            [logon(time, "ann", f"host {host_id}") for host_id in host_ids],
        )
        stream_baseline_upsert(spark, site.path, output)
        return get_parquet_mtimes(output).keys()

    files_before = process_batch("01-10 09:00", range(3000))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in process_batch("01-11 09:00", [0]) - files_before
        )
        == 1
    )
    process_batch("09:00", range(3000, 10_000))
    assert VersionedTable(spark, f"{output}/baseline").read().count() == 7000


def test_rolling_baseline_persists_across_restarts_and_expires_idle_pairs(
    spark, site, output
):
    def process_batch(*events):
        site.add(
            "vpn_access",
            [make_vpn_event(f"{day} 09:00", account, None) for day, account in events],
        )
        return stream_rolling_novelty(spark, site.path, output)

    process_batch(
        ("01-05", "ann"), ("01-05", "idle"), ("01-06", "bob"), ("01-31", "ann")
    )
    remove_last_checkpoint_commit(output)
    alerts_df = process_batch(("02-20", "ann"), ("02-20", "bob"))
    assert collect_rows(alerts_df, "target_user_name", "event_day") == [
        ("bob", date(2025, 1, 6)),
        ("bob", date(2025, 2, 20)),
    ]
    assert collect_rows(
        VersionedTable(spark, f"{output}/baseline").read(), "target_user_name"
    ) == [("ann",), ("bob",)]
    with pytest.raises(
        StreamingQueryException,
        match="arrived after the days through 2025-02-20 were closed",
    ):
        process_batch(("02-19", "cy"))


def test_burst_is_aggregated_across_midnight_and_batches(spark, site, output):
    def process_batch(time, accounts):
        failed_logon_fields = {
            "event_class_id": "LOGON_FAILED",
            "attacker_address": "10.0.0.1",
        }
        site.add(
            "windows_logons",
            [logon(time, account, "h1", **failed_logon_fields) for account in accounts],
        )
        return stream_sliding_threshold(spark, site.path, output)

    assert process_batch("00:02:59", "cde").isEmpty()
    expected_burst = (
        at("03-30 23:58"),
        "10.0.0.1",
        5,
        at("03-30 23:58"),
        at("00:02:59"),
    )
    assert collect_rows(process_batch("03-30 23:58", "abc")) == [expected_burst]
    superseded_paths = list_superseded_versions(
        spark, output, oldest_day=date(2025, 3, 31)
    )
    assert [Path(path).name for path in superseded_paths if "version=" not in path] == [
        "event_day=2025-03-30"
    ]


def test_running_job_processes_backlog_in_batches_and_stops_after_timeout(
    spark, site, output
):
    for host in ("h1", "h2"):
        site.add("windows_logons", [logon("09:00", "ann", host)])
    job = LiveBaseline(
        WINDOWS_EVENTS.rows(StreamStore(spark, site.path, files_per_batch=1)),
        output,
        ["device_host"],
    )
    run_streams_for([job], timedelta(seconds=2), every=timedelta(seconds=1))
    assert not spark.streams.active
    assert collect_rows(job.catch_up(), "device_host") == [("h1",), ("h2",)]
    assert (Path(output) / "position" / "commits" / "1").exists()


def test_burst_split_across_batches_yields_one_anomaly_per_slot(spark, site, output):
    def process_batch(*events):
        site.add("windows_logons", [logon(*event) for event in events])
        anomalies_df = stream_threshold_rules(spark, site.path, output=output)
        return sorted(
            collect_rows(
                anomalies_df, "slot_start", "target_value", "ts", "recent_keys"
            )
        )

    rule = "Logons;L2;Many hosts;;aggregate;duser,dhost;duser;duser,dhost;;;2"
    site.configure(
        [rule],
        realtime={
            "Logons": {"Desks": make_product_config("events", windows_logons={})}
        },
    )
    assert (
        process_batch(
            ("09:03", "ann", "h1"),
            ("09:04", "ann", "h1"),
            ("09:05", "ann", "h2"),
            ("11:00", None, "h1"),
        )
        == []
    )
    null_user_anomaly = (at("11:00"), None, at("11:00"), 2)
    assert process_batch(("09:02", "ann", "h2"), ("11:01", None, None)) == [
        (at("09:00"), "ann", at("09:02"), 2),
        null_user_anomaly,
    ]
    assert process_batch(("09:00", "ann", "h3"), ("09:02", "ann", "h2")) == [
        (at("09:00"), "ann", at("09:00"), 3),
        null_user_anomaly,
    ]
