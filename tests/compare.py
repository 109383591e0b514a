"""Test helpers for inspecting results, query plans and output files, and for comparing results against DuckDB."""

from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from firstsight.sources.schemas import CONTROL_SCHEMAS, EVENT_TABLES

TABLES = (*EVENT_TABLES, *CONTROL_SCHEMAS)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples. The sort is null-safe and ignores floats, so rounding errors cannot affect it."""
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return sort_rows(connection.sql(sql).fetchall())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_parquet_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under ``folder``, searching recursively."""
    return {
        file: file.stat().st_mtime_ns for file in Path(folder).rglob("part-*.parquet")
    }


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        assert df.columns == relation.columns
        expected = sort_rows(relation.fetchall())
    assert expected, "these tables give the statement nothing to return"
    actual = collect_rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
    assert len(actual) == len(expected)
