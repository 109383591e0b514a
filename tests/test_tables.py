"""Tests for persisted tables and intermediate data, including retried and interrupted writes."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from firstsight.clock import DEFAULT_CLOCK, Period
from firstsight.folders import child_path
from firstsight.functions.frames import create_local_df
from firstsight.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from firstsight.session import run_concurrently
from firstsight.sinks.marks import WatermarkTable
from firstsight.sinks.tables import (
    AppendTable,
    UpsertTable,
    VersionedTable,
    list_superseded_versions,
)
from tests.compare import collect_rows
from tests.tables import at

SCHEMA = "id bigint, part string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def inject_failure(df):
    return df.repartition(1).withColumn(
        "id", raise_error("made-up failure").cast("long")
    )


@pytest.mark.parametrize("day_column", [None, "day"])
def test_append_new_skips_existing_ids(spark, output, day_column):
    schema = "day date, id bigint"
    first_day = date(2025, 3, 30)
    second_day = date(2025, 3, 31)
    table = AppendTable(spark, output, schema, day_column)
    assert table.read().columns == ["day", "id"]
    table.append_new(
        create_local_df(spark, [(first_day, 1), (second_day, 2)], schema), ["id"]
    )
    table.append_new(
        create_local_df(spark, [(second_day, 2), (second_day, 3)], schema),
        ["id"],
        among=[Period.of_day(second_day)],
    )
    assert collect_rows(table.read()) == [
        (first_day, 1),
        (second_day, 2),
        (second_day, 3),
    ]
    assert not any(
        f"day={first_day}" in file
        for file in table.read([DEFAULT_CLOCK.recent]).inputFiles()
    )


def test_append_does_not_commit_files_staged_by_interrupted_write(spark, output, rows):
    rows((1, "a")).write.parquet(
        f"{output}/_temporary/0/task_202503311200_0001_m_000000"
    )
    table = AppendTable(spark, output, SCHEMA)
    table.append_new(rows((1, "a")), ["id"])
    assert collect_rows(table.read()) == [(1, "a")]


def test_failed_replace_preserves_current_version(spark, output, rows):
    table = VersionedTable(spark, output, SCHEMA)
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(inject_failure(rows((2, "a"))))
    assert collect_rows(table.read()) == [(1, "a")]
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert collect_rows(table.read()) == [(11, "a")]


def test_partitions_are_replaced_and_dropped_independently(spark, output, rows):
    table = VersionedTable(spark, output, SCHEMA, "part")
    table.replace(rows((1, "a"), (2, "b"), (3, "c"), (4, "d")))
    table.replace(rows((5, "b")), partitions=["b", "c"])
    table.replace_partition(rows((6, "e")).drop("part"), "e")
    table.drop_partitions(["d"])
    assert table.partitions() == ["a", "b", "e"]
    assert collect_rows(table.read()) == [(1, "a"), (5, "b"), (6, "e")]
    assert collect_rows(table.read(["e"])) == [(6, "e")]


def test_deleting_superseded_versions_preserves_table_contents(spark, output, rows):
    unpartitioned_table = VersionedTable(spark, f"{output}/whole", SCHEMA)
    partitioned_table = VersionedTable(spark, f"{output}/deeper/parted", SCHEMA, "part")
    for df in (rows((1, "a"), (2, "b")), rows((3, "b")), rows((4, "b"))):
        unpartitioned_table.replace(df)
        partitioned_table.replace(df)
    partitioned_table.drop_partitions(["b"])
    partitioned_table.replace(rows((6, "d")))
    partitioned_table.drop_partitions(["d"])
    partitioned_table.replace(rows((5, "c")))
    Path(unpartitioned_table.path, "version=000000004").mkdir()

    # The partitioned table retains only the versions containing partitions a and c.
    # The stale partition b, stored in the same version as a, must not reappear.
    for expected_count in (7, 0):
        superseded_paths = list_superseded_versions(spark, output)
        assert len(superseded_paths) == expected_count
        for path in superseded_paths:
            shutil.rmtree(path)
        assert collect_rows(unpartitioned_table.read()) == [(4, "b")]
        assert collect_rows(partitioned_table.read()) == [(1, "a"), (5, "c")]


def test_upserts_are_order_independent_and_idempotent(spark, output, rows):
    table = UpsertTable(VersionedTable(spark, output, SCHEMA), ["part"], highest=["id"])
    for batch_df in (rows((5, "a")), rows((2, "a"), (1, "b")), rows((5, "a"))):
        table.upsert(batch_df)
    assert collect_rows(table.read()) == [("a", 5), ("b", 1)]
    table.compact(keep=col("id") > 1)
    assert collect_rows(table.table.read()) == [(5, "a")]


def test_watermarks_preserve_microseconds_and_are_monotonic(spark, output):
    mail_key = ("events", "mail")
    vpn_key = ("events", "vpn")
    WatermarkTable(spark, output).advance(
        {mail_key: at("11:00:00.000001"), vpn_key: at("03-09 02:30")}
    )
    WatermarkTable(spark, output).advance({mail_key: at("10:00")})
    assert WatermarkTable(spark, output).load() == {
        mail_key: at("11:00:00.000001"),
        vpn_key: at("03-09 02:30"),
    }


def test_child_path_prevents_path_traversal():
    assert child_path("/state/", "../a b") == "/state/..%2Fa%20b"
    with pytest.raises(ValueError, match="cannot name a folder"):
        child_path("/state", "..")


def test_scratch_scope_removes_only_data_materialized_in_scope(spark, rows):
    def materialize_and_get_dir(_=None) -> Path:
        return Path(urlparse(materialize(rows((1, "a"))).inputFiles()[0]).path).parent

    unscoped_dir = materialize_and_get_dir()
    with pytest.raises(KeyError), scratch_scope(spark):
        scoped_dirs = [
            materialize_and_get_dir(),
            *run_concurrently(spark, materialize_and_get_dir, range(2)),
        ]
        assert all(
            directory.is_relative_to(get_checkpoint_dir(spark))
            for directory in scoped_dirs
        )
        raise KeyError
    assert unscoped_dir.exists()
    assert not any(directory.exists() for directory in scoped_dirs)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={CHECKPOINT_SETTING: "hdfs:///x"}, sparkContext=context
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
