"""Storage backends for event tables. Jobs depend only on ``EventStore``, so they run unchanged on any backend."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firstsight.folders import Folder, child_path
from firstsight.functions.frames import union_by_name
from firstsight.session import run_concurrently
from firstsight.sources.schemas import (
    CONTROL_SCHEMAS,
    EVENT_TABLES,
    require_common_fields,
)

EVENT_KEY = ["source_table", "record_id"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table's ``<name>.parquet`` file or folder in ``data_dir``."""
    return child_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = (
        spark.read.schema(CONTROL_SCHEMAS[name])
        if name in CONTROL_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


class EventStore(ABC):
    def __init__(self, spark: SparkSession):
        self.spark = spark

    def offers(self, table: str, database: str | None = None) -> bool:
        """Return whether a configured table is an event table in this store."""
        return table in EVENT_TABLES

    @abstractmethod
    def table(self, table: str, database: str | None = None) -> DataFrame:
        """Return all rows of an event table."""

    def all_events(self, tables: Sequence[str] = EVENT_TABLES) -> DataFrame:
        """Union the tables by column name, keeping all columns and tagging each row with its ``source_table``."""
        dfs = run_concurrently(self.spark, self.table, tables)
        return union_by_name(
            df.withColumn("source_table", lit(name)) for name, df in zip(tables, dfs)
        )


class FolderStore(EventStore):
    """Event store backed by Parquet tables in a single folder. The configured database is ignored.

    Each table's file listing is cached, so all steps of a run read the same snapshot. Create one store per run.
    With ``any_table``, any table in the folder can be a source, even without a declared schema.
    """

    def __init__(self, spark: SparkSession, data_dir: str, any_table: bool = False):
        super().__init__(spark)
        self.data_dir = data_dir
        self.any_table = any_table
        self._opened: dict[str, DataFrame] = {}

    def offers(self, table: str, database: str | None = None) -> bool:
        return (
            super().offers(table)
            or self.any_table
            and Folder(self.spark, table_path(self.data_dir, table)).exists()
        )

    def table(self, table: str, database: str | None = None) -> DataFrame:
        if table not in self._opened:
            df = read_table(self.spark, self.data_dir, table)
            require_common_fields(table, df.schema)
            self._opened.setdefault(table, df)
        return self._opened[table]
