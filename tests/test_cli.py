"""End-to-end CLI tests using the example configuration."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstsight.cli import main
from firstsight.detection.failover import NoStoreAvailableError
from firstsight.jobs import JOBS
from firstsight.scratch import get_checkpoint_dir
from firstsight.sinks.tables import VersionedTable
from tests.compare import collect_rows
from tests.tables import (
    RULE_HEADER,
    Site,
    at,
    make_event,
    make_mail_event,
    logon,
    make_product_config,
)

EXAMPLES = Path(__file__).parents[1] / "examples"


@pytest.fixture
def events(site):
    site.add(
        "mail_tracking",
        [
            make_mail_event("03-10 09:00", "ann", "bob"),
            make_mail_event("11:00", "ann", "cy"),
        ],
    )
    site.add("windows_logons", [logon("03-10 09:00", "ann", "h1")])
    return site.add(
        "unix_logons",
        [
            logon("11:56", "ann", host, event_class_id="USER_AUTH")
            for host in ("h1", "h2")
        ],
    )


@pytest.fixture
def command(spark, events, output):
    """Return a CLI runner that uses the example configuration. Extra arguments override the defaults."""
    default_options = {
        "--rules": EXAMPLES / "rules.csv",
        "--sources": EXAMPLES / "sources.json",
        "--month-tables": EXAMPLES / "month_tables.json",
        "--anomaly-tables": EXAMPLES / "anomaly_tables.json",
        "--events": events.path,
        "--state": output,
        "--run-time": "2025-03-31T09:00Z",
    }
    default_args = [str(part) for option in default_options.items() for part in option]
    return lambda name, *args: main([name, *default_args, *map(str, args)], spark)


def test_baseline_and_detect_fail_over_to_standby_store(
    spark, command, events, output, tmp_path, capsys
):
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    failover_args = ["--events", tmp_path / "gone", events.path]
    assert (
        command(
            "baseline", "--run-time", "2025-03-30T02:00", "--keys-only", *failover_args
        )
        == 0
    )
    assert (
        command(
            "baseline", "--run-time", "2025-03-31T02:00", "--keys-only", "--incremental"
        )
        == 0
    )
    assert command("detect", "--show", "newest", *failover_args) == 0
    assert "[ann, h2]" in capsys.readouterr().out
    stored_df = spark.read.parquet(f"{output}/anomalies/findings.shell_logons")
    assert collect_rows(stored_df, "key_values", "baseline_from", "run_time") == [
        (["ann", "h2"], "month_table", at("12:00"))
    ]
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoints_before

    main(["superseded", output], spark)
    assert [Path(line).parent.name for line in capsys.readouterr().out.split()] == [
        "Logons",
        "Mail",
    ]


def test_detect_resumes_from_imported_watermark_files(spark, command, output, tmp_path):
    watermark_dir = tmp_path / "old" / "events_read_mail_tracking"
    watermark_dir.mkdir(parents=True)
    (watermark_dir / "part-0.json").write_text(
        '{"last_occurrence":"2025-03-31T10:30:00.000+03:00"}\n'
    )
    assert (
        command("adopt", "--mark-files", watermark_dir.parent) == command("detect") == 0
    )
    assert collect_rows(
        spark.read.parquet(f"{output}/anomalies/findings.mail"), "key_values"
    ) == [(["ann", "cy"],)]


def test_validate_fails_only_for_file_with_invalid_rule(command, tmp_path, capsys):
    assert command("validate") == 0
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text((EXAMPLES / "rules.csv").read_text() + "Mail;MAIL3;Cut off\n")
    assert command("validate", "--rules", rules_path) == 1
    assert "cell_count" in capsys.readouterr().out


@pytest.fixture
def databases(spark, events):
    """Create the example databases in the session catalog and drop them on teardown."""
    for database in ("events", "months", "findings"):
        spark.sql(f"CREATE DATABASE {database}")
    for table_dir in events.folder.iterdir():
        spark.catalog.createTable(f"events.{table_dir.stem}", str(table_dir))
    yield
    for database in ("events", "months", "findings"):
        spark.sql(f"DROP DATABASE {database} CASCADE")


def test_baseline_and_detect_read_from_and_append_to_catalog_tables(
    spark, command, databases
):
    catalog_args = ["--events", "catalogs", "--months-in-catalogs"]
    for _ in range(2):
        assert command("baseline", *catalog_args, "--run-time", "2025-03-31T02:00") == 0
        assert (
            command(
                "detect",
                *catalog_args,
                "--write-to-catalogs",
                "--run-time",
                "2025-03-31T11:00",
            )
            == 0
        )
    assert set(
        collect_rows(spark.table("months.mail"), "sender_address", "recipient_address")
    ) == {("ann", "bob")}
    assert collect_rows(
        spark.table("findings.mail"), "recipient_address", "baseline_from"
    ) == [("cy", "month_table")]


def test_supports_custom_tables_config_format_time_zone_and_exemptions(
    spark, tmp_path, output
):
    swipes = [
        ("03-10 09:00", "ann", "front"),
        ("11:56", "ann", "vault"),
        ("11:57", "robot", "vault"),
    ]
    rows = [make_event(time, badge=badge, door=door) for time, badge, door in swipes]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "door_swipes.parquet")
    Site(tmp_path).add(
        "rule_exemptions", [{"exemption_id": 1, "anomaly_code": "D1", "actor": "robot"}]
    )
    rule = "Двери|D1|Новая дверь||списочная|badge, door|badge|badge, door|found|doors|"
    (tmp_path / "rules").write_text(
        f"{RULE_HEADER.replace(';', '|')}\n{rule}", "cp1251"
    )
    sources = {"Двери": {"Reader": make_product_config("events", door_swipes={})}}
    (tmp_path / "sources").write_text(json.dumps(sources, ensure_ascii=False), "cp1251")
    site_args = [f"--{name}={tmp_path / name}" for name in ("rules", "sources")]
    site_args += [
        f"--events={tmp_path}",
        f"--state={output}",
        f"--exemptions={tmp_path}/rule_exemptions.parquet",
    ]
    site_args += [
        "--encoding=cp1251",
        "--delimiter=|",
        "--zone=+05:00",
        "--run-time=2025-03-31T07:00Z",
    ]

    assert (
        main(["detect", *site_args], spark) == main(["watch", *site_args], spark) == 0
    )
    stored_df = spark.read.parquet(f"{output}/anomalies/found.doors")
    assert collect_rows(stored_df, "anomaly", "badge", "door") == [
        ("Новая дверь", "ann", "vault")
    ]
    streamed_df = VersionedTable(spark, f"{output}/stream-2025-03-31/anomalies").read()
    assert collect_rows(streamed_df, "key_values") == [
        (["ann", "vault"],),
        (["robot", "vault"],),
    ]


def test_detect_raises_when_no_source_is_available(command):
    with pytest.raises(
        NoStoreAvailableError, match="catalogs: no rule is valid for the 0 sources"
    ):
        command("detect", "--events", "catalogs")


def test_watch_processes_past_day_and_exits(spark, command, output):
    assert command("watch") == 0
    stored_df = VersionedTable(spark, f"{output}/stream-2025-03-31/anomalies").read()
    assert collect_rows(stored_df, "key_values") == [(["ann", "cy"],)]


def test_readme_lists_every_job():
    readme = (EXAMPLES.parent / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_runs_job_by_name_and_rejects_unsupported_option(spark, events, output):
    args = [
        "run",
        "novelty_reasons",
        "--data",
        events.path,
        "--run-time",
        "2025-03-31T12:00",
    ]
    assert main([*args, "--save", output], spark) == 0
    assert collect_rows(spark.read.parquet(output)) == [
        ("ann", "cy", at("11:00"), "unknown_recipient")
    ]
    with pytest.raises(SystemExit, match="takes no day"):
        main([*args, "--day", "2025-03-30"], spark)
