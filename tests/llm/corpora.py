"""Helpers for building and checking small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firstsight.functions.frames import create_local_df
from tests.compare import sort_rows, collect_rows

# Column names the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    *"added block chunk count group kept label lang_pred payload position recipe root row score source".split(),
    *"spans start token_ids trains words".split(),
    "a.b",
    "odd `name`",
)


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra, clashing columns that must not affect results."""
    return create_local_df(spark, rows, schema).select(
        "*", *[lit("extra").alias(name) for name in CLASHING_NAMES]
    )


def generate_words(seed: object, length: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 11)))
        for _ in range(length)
    ]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    words: Sequence[str], positions: Iterable[int], prefix: str = "other"
) -> list[str]:
    positions = set(positions)
    return [
        f"{prefix}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def assert_matches_statement(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir) / "documents.parquet")).create_view(
            "documents"
        )
        relation = connection.sql(sql)
        assert df.columns == relation.columns
        assert collect_rows(df) == sort_rows(relation.fetchall())
