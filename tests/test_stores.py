"""Test store failover, catalog tables and the event archive."""

import json
import re
from datetime import date
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstsight.clock import DEFAULT_CLOCK, TICK, Period, filter_by_periods
from firstsight.detection.failover import (
    NoStoreAvailableError,
    find_new_addresses_with_failover,
)
from firstsight.detection.job import find_anomalies
from firstsight.detection.runs import mail_new_recipients
from firstsight.detection.standard_rules import NEW_ADDRESS, NEW_HOST
from firstsight.functions.frames import create_local_df
from firstsight.functions.quoting import quoted
from firstsight.functions.times import event_day
from firstsight.intake.archive import ArchiveStore, event_archive_load, load_archive
from firstsight.intake.lateness import late_row_quarantine
from firstsight.plans.rulebook import RuleBook
from firstsight.settings import DEFAULT_ZONE
from firstsight.sources.catalogs import (
    CatalogStore,
    Connection,
    get_configured_connections,
    register_catalog,
)
from firstsight.sources.feeds import MAIL, WINDOWS_EVENTS, Feed
from firstsight.sources.schemas import CONTROL_SCHEMAS, SchemaMismatchError
from firstsight.sources.stores import FolderStore, table_path
from firstsight.streaming.novelty import stream_new_recipients
from tests.compare import get_parquet_mtimes, get_query_plan, collect_rows
from tests.tables import (
    Site,
    make_vpn_event,
    at,
    make_mail_event,
    logon,
    make_product_config,
)

ACCESS_EVENTS = [
    make_vpn_event("03-10 09:00", "ann", "198.51.100.1"),
    make_vpn_event("11:56", "ann", "198.51.100.2"),
]


def spoil_pages(file: Path) -> None:
    """Corrupt a Parquet file's data pages but keep its footer, so it opens successfully and fails only on read."""
    content = file.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    file.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )


# Simulated file corruption scenarios.
FILE_CORRUPTIONS = {
    "not parquet": lambda file: file.write_text("made-up content that is no table"),
    "spoiled pages": spoil_pages,
    "no files": Path.unlink,
    "other columns": lambda file: pq.write_table(pa.table({"ts": ["noon"]}), file),
}


@pytest.fixture
def copies(tmp_path):
    return {
        name: Site(tmp_path / name).add("vpn_access", ACCESS_EVENTS)
        for name in ("primary", "standby")
    }


def run_detection_with_failover(spark, sites):
    return find_new_addresses_with_failover(
        {name: FolderStore(spark, site.path) for name, site in sites.items()}
    )


def test_reads_only_from_primary_when_healthy(spark, copies):
    copies["standby"].add(
        "vpn_access", [make_vpn_event("11:57", "bob", "198.51.100.3")]
    )
    assert collect_rows(run_detection_with_failover(spark, copies)) == [
        ("ann", "198.51.100.2", at("11:56"), "primary")
    ]


@pytest.mark.parametrize("damage", FILE_CORRUPTIONS)
def test_fails_over_to_standby_when_primary_is_unreadable(
    spark, copies, caplog, damage
):
    FILE_CORRUPTIONS[damage](next(copies["primary"].folder.glob("*/*.parquet")))
    assert collect_rows(run_detection_with_failover(spark, copies)) == [
        ("ann", "198.51.100.2", at("11:56"), "standby")
    ]
    assert "primary passed over" in caplog.text


def test_error_includes_failure_reason_for_each_store(spark, tmp_path):
    with pytest.raises(
        NoStoreAvailableError,
        match="primary: .*PATH_NOT_FOUND.*standby: .*PATH_NOT_FOUND",
    ):
        run_detection_with_failover(
            spark, {name: Site(tmp_path / name) for name in ("primary", "standby")}
        )


def create_source_configs_df(spark, **products):
    return create_local_df(
        spark,
        [("realtime", json.dumps({"Class": products}))],
        CONTROL_SCHEMAS["source_configs"],
    )


def test_each_database_is_registered_once_and_repr_omits_password(spark):
    # Dummy credentials for the test.
    product_config = {
        **make_product_config("events", t={}),
        "user": "reader",
        "password": "made-up",
    }
    (connection,) = get_configured_connections(
        create_source_configs_df(spark, a=product_config, b=product_config)
    )
    assert "made-up" not in repr(connection)

    session = spark.newSession()
    register_catalog(
        session,
        connection,
        "org.example.Catalog",
        {"url": "db://{host}:{port}", "user": "{user}"},
    )
    settings = [
        session.conf.get(f"spark.sql.catalog.events_read{option}")
        for option in ("", ".url", ".user")
    ]
    assert settings == ["org.example.Catalog", "db://events.invalid:1", "reader"]
    with pytest.raises(ValueError, match="needs 'user'"):
        register_catalog(
            session, Connection("events"), "org.example.Catalog", {"user": "{user}"}
        )


def test_rejects_database_with_conflicting_addresses(spark):
    product_config = make_product_config("events", t={})
    with pytest.raises(ValueError, match="two different addresses"):
        get_configured_connections(
            create_source_configs_df(
                spark, a=product_config, b={**product_config, "port": "2"}
            )
        )


def test_catalog_store_supports_ltz_timestamps_numeric_keys_and_missing_record_ids(
    spark, output
):
    timestamps = [
        at(time).replace(tzinfo=ZoneInfo(DEFAULT_ZONE))
        for time in ("03-10 09:00", "11:56")
    ]
    rows = [(ts, ts, "ann", address) for address, ts in enumerate(timestamps)]
    schema = "`timestamp` timestamp, end_time timestamp, target_user_name string, attacker_address bigint"
    create_local_df(spark, rows, schema).write.saveAsTable(
        "default.gateway_view", path=output
    )

    store = CatalogStore(spark, quoted, time_column="timestamp")
    anomalies_df = find_anomalies(
        RuleBook.of_one_rule(store, NEW_ADDRESS, Feed("gateway_view")), DEFAULT_CLOCK
    ).anomalies
    assert collect_rows(anomalies_df, "key_values", "ts") == [
        (["ann", "1"], at("11:56"))
    ]
    recent_df = filter_by_periods(
        store.table("gateway_view", "default"), DEFAULT_CLOCK.recent
    )
    assert "GreaterThanOrEqual(timestamp," in get_query_plan(recent_df)


def test_archive_deduplicates_overlapping_loads_without_rewriting_files(
    spark, site, output
):
    old_event = logon("03-10 09:00", "ann", "h1", record_id=1)
    overlapping_event = logon("03-30 20:00", "ann", "h2")
    site.add(
        "windows_logons",
        [old_event, old_event, overlapping_event, logon("11:56", "ann", "h3")],
    )
    site.add(
        "vpn_access", [make_vpn_event("03-10 09:00", "ann", None, record_id=1)]
    ).completed()
    load_archive(FolderStore(spark, site.path), output, [Period(end=at("06:00"))])
    mtimes_before = get_parquet_mtimes(output)

    counts_df = event_archive_load(spark, site.path, output=output)
    assert collect_rows(
        counts_df, "source_table", "event_day", "stored_rows", "copies_dropped"
    ) == [
        ("vpn_access", date(2025, 3, 10), 1, 0),
        ("windows_logons", date(2025, 3, 10), 1, 1),
        ("windows_logons", date(2025, 3, 30), 1, 0),
        ("windows_logons", date(2025, 3, 31), 1, 0),
    ]
    assert mtimes_before.items() <= get_parquet_mtimes(output).items()
    assert {
        file.parent.name
        for file in get_parquet_mtimes(output).keys() - mtimes_before.keys()
    } == {"event_day=2025-03-31"}

    archive = ArchiveStore(spark, output)
    anomalies_df = find_anomalies(
        RuleBook.of_one_rule(archive, NEW_HOST, WINDOWS_EVENTS), DEFAULT_CLOCK
    ).anomalies
    assert collect_rows(anomalies_df, "key_values") == [(["ann", "h3"],)]
    recent_df = filter_by_periods(WINDOWS_EVENTS.rows(archive), DEFAULT_CLOCK.recent)
    assert re.search(
        r"PartitionFilters: .*event_day#\d+ >= 2025-03-31", get_query_plan(recent_df)
    )


@pytest.mark.parametrize(
    "job", [mail_new_recipients, stream_new_recipients, late_row_quarantine]
)
def test_job_supports_table_partitioned_by_day(spark, site, tmp_path, job):
    late_event = make_mail_event("03-10 09:00", "ann", "bob", end_time=None)
    mail_events = [
        late_event,
        make_mail_event("11:56", "ann", "bob"),
        make_mail_event("11:56", "ann", "cy"),
    ]
    unpartitioned_df = MAIL.read(
        spark, Site(tmp_path / "flat").add("mail_tracking", mail_events).path
    )
    unpartitioned_df.select("*", event_day()).write.partitionBy("event_day").parquet(
        table_path(site.path, MAIL.table)
    )
    assert job(spark, site.completed().path).count() == 1


def test_archive_rejects_table_with_schema_mismatch(spark, site, output):
    FILE_CORRUPTIONS["other columns"](
        next(site.completed().folder.glob("vpn_access.parquet/*"))
    )
    with pytest.raises(
        SchemaMismatchError,
        match="vpn_access needs the columns record_id:bigint, ts:timestamp_ntz",
    ):
        event_archive_load(spark, site.path, output=output)


def test_late_row_quarantine_preserves_source_columns_and_is_idempotent(
    spark, site, output
):
    late_event = logon("08:00", "ann", "h1", end_time=at("03-30 08:00"))
    on_time_events = [
        logon("08:00", "cy", "h1", end_time=end_time)
        for end_time in (at("03-30 08:00") + TICK, at("09:00"))
    ]
    site.add(
        "unix_logons",
        [
            late_event,
            late_event,
            logon("08:00", "bob", "h1", end_time=None),
            *on_time_events,
        ],
    ).completed()
    for day in (DEFAULT_CLOCK.day, None):
        late_row_quarantine(spark, site.path, output, day)
    quarantined_df = spark.read.parquet(output).select(
        "target_user_name", "reason", "lag_seconds"
    )
    assert collect_rows(quarantined_df) == [
        ("ann", "late", 86400),
        ("bob", "no_end_time", None),
    ]
