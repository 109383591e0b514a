"""Helpers for moving small, bounded metadata between Python and Spark, and for unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstsight.functions.keys import all_of
from firstsight.functions.quoting import quoted

METADATA_ROW_LIMIT = 100_000


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Return the schema with all fields nullable, as they are when read back from files."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def build_string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema with a string column for each name."""
    return ", ".join(f"{quoted(name)} string" for name in names)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of metadata rows. Arrow produces a relation of known size that needs no Python worker."""
    schema = to_nullable_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = METADATA_ROW_LIMIT
) -> list[Row]:
    """Collect metadata rows to the driver, raising rather than truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.where(all_of(isnotnull(column) for column in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_or_empty(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType | str
) -> DataFrame:
    """Like ``union_by_name``, but return an empty DataFrame with ``schema`` if there are no inputs."""
    dfs = list(dfs)
    return union_by_name(dfs) if dfs else create_local_df(spark, [], schema)
