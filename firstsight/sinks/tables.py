"""Parquet and catalog tables with the idempotent writes the jobs need. Assumes a single writer per table."""

import json
import secrets
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstsight.clock import ALL_TIME, Period
from firstsight.folders import VERSION_PREFIX, Folder
from firstsight.functions.frames import to_nullable_schema, create_local_df
from firstsight.functions.keys import any_of
from firstsight.operators.joins import prefilter_by_keys

COMPLETE_MARKER = "_COMPLETE"
# Per-version metadata files: the partition-to-version manifest if partitioned, otherwise the initial size.
PARTITION_LIST = "_PARTITIONS"
WRITTEN_SIZE = "_SIZE"
# Each appended file beyond FREE_FILES adds FILE_COST bytes, like the file open cost in Spark's scan planning.
FREE_FILES, FILE_COST = 64, 4 << 20
# Suffix for working tables, where a stream buffers rows only to match them with later ones.
WORKING_SUFFIX = "-working"
# Hadoop stages output under this attempt ID and commits every file it finds there.
ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


def _build_writer(
    df: DataFrame, partition_by: str | None = None, sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a writer, rebalancing so small partitions get one file and large ones are split across tasks.

    A random attempt ID prevents committing staged files left behind by a killed write.
    """
    if partition_by is not None:
        df = df.hint("rebalance", partition_by).sortWithinPartitions(
            partition_by, *sort_by
        )
    writer = df.write.option(ATTEMPT_OPTION, secrets.randbits(31))
    return writer if partition_by is None else writer.partitionBy(partition_by)


class Appendable(ABC):
    """An append-only table, optionally organized by the date in ``day_column``."""

    @abstractmethod
    def read(self, periods: Sequence[Period] = (ALL_TIME,)) -> DataFrame:
        """Read the rows in ``periods``. The result may include other rows and is empty before the first write."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""

    def append_new(
        self,
        df: DataFrame,
        id_columns: Sequence[str],
        among: Sequence[Period] = (ALL_TIME,),
    ) -> None:
        """Append rows whose ``id_columns`` match no stored row. Idempotent as long as the IDs are non-null.

        ``among`` limits the scan to the periods that could contain duplicate IDs.
        """
        self.append(
            df.join(self.read(among).select(*id_columns), list(id_columns), "left_anti")
        )


@dataclass(frozen=True)
class AppendTable(Appendable):
    """An append-only Parquet directory. Reads prune day partitions before listing their files."""

    spark: SparkSession
    path: str
    schema: StructType | str
    day_column: str | None = None
    sort_by: Sequence[str] = ()

    def read(self, periods: Sequence[Period] = (ALL_TIME,)) -> DataFrame:
        schema = to_nullable_schema(self.schema)
        paths = self._folders(periods)
        if not paths:
            return create_local_df(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )
        return (
            df.where(Period.spanning(periods).holds_minute())
            if "event_minute" in schema.names
            else df
        )

    def append(self, df: DataFrame) -> None:
        aligned_df = df.to(to_nullable_schema(self.schema))
        _build_writer(aligned_df, self.day_column, self.sort_by).mode("append").parquet(
            self.path
        )

    def _folders(self, periods: Sequence[Period]) -> list[str]:
        root = Folder(self.spark, self.path)
        if self.day_column is None:
            return [self.path] if root.exists() else []
        days = {
            name: date.fromisoformat(name.partition("=")[2])
            for name in root.names(f"{self.day_column}=")
        }
        return [
            f"{self.path}/{name}"
            for name, day in days.items()
            if any(period.touches(day) for period in periods)
        ]


@dataclass(frozen=True)
class CatalogTable(Appendable):
    """A catalog table identified by its qualified name and created on first write."""

    spark: SparkSession
    name: str
    schema: StructType | str
    day_column: str | None = None

    def read(self, periods: Sequence[Period] = (ALL_TIME,)) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.table(self.name)
        return (
            df.where(any_of(period.holds_day(self.day_column) for period in periods))
            if self.day_column
            else df
        )

    def append(self, df: DataFrame) -> None:
        """Append with schema evolution: add new columns to the table and fill table-only columns with null."""
        df = df.to(to_nullable_schema(self.schema))
        if self.spark.catalog.tableExists(self.name):
            existing_columns = self.spark.table(self.name).columns
            if new_fields := StructType(
                [
                    field
                    for field in to_nullable_schema(self.schema)
                    if field.name not in existing_columns
                ]
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toDDL()})"
                )
            df = df.to(self.spark.table(self.name).schema)
        df.write.mode("append").saveAsTable(self.name)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table that is replaced in full or, with ``partition_by``, per partition.

    Each replacement goes to a new ``version=N`` directory and becomes visible only once marked complete. A job can
    therefore derive the next state from the current one, a crash leaves the current version intact, and
    concurrent readers are unaffected. If ``schema`` is omitted, it is inferred from the stored files.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: str | None = None

    def exists(self) -> bool:
        return next(self._complete_versions(), None) is not None

    def partitions(self) -> list[str]:
        """Return the values of partitions that have files, as sorted strings."""
        return sorted(self._live_folders())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        active_paths = self._live_folders()
        paths = (
            list(active_paths.values())
            if partitions is None
            else [active_paths[value] for value in partitions]
        )
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"no table at {self.path}")
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            return reader.parquet(*paths).drop("version")
        return (
            reader.schema(self.schema)
            .parquet(*paths)
            .to(to_nullable_schema(self.schema))
        )

    def replace(self, df: DataFrame, partitions: Iterable[object] = ()) -> None:
        """Replace the table or, if partitioned, the partitions present in ``df`` or listed in ``partitions``."""
        version = Folder(self.spark, self.path).next_version()
        _build_writer(df, self.partition_by).parquet(version.path)
        self._publish(version, partitions)

    def replace_partition(self, df: DataFrame, value: object) -> None:
        """Replace one partition without a shuffle. ``df`` must not contain the partition column."""
        version = Folder(self.spark, self.path).next_version()
        _build_writer(df).parquet(f"{version.path}/{self.partition_by}={value}")
        self._publish(version, [value])

    def drop_partitions(self, partitions: Iterable[object]) -> None:
        self._publish(Folder(self.spark, self.path).next_version(), partitions)

    def append(self, df: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        if self.partition_by is not None:
            raise ValueError("a partitioned table is written by replacing partitions")
        current_version = next(self._complete_versions(), None)
        if current_version is None:
            initial_version = Folder(self.spark, self.path).next_version()
            _build_writer(df).parquet(initial_version.path)
            self._publish(initial_version, size=(0, 0))
        else:
            _build_writer(df).mode("append").parquet(current_version.path)

    def has_doubled(self) -> bool:
        """Return whether the table size, including file overhead, has more than doubled since the last replace."""
        current_version = next(self._complete_versions(), None)
        if current_version is None:
            return False
        (size, file_count), (initial_size, initial_file_count) = (
            current_version.size(),
            json.loads(current_version.read_file(WRITTEN_SIZE)),
        )
        return (
            size + max(file_count - initial_file_count - FREE_FILES, 0) * FILE_COST
            > 2 * initial_size
        )

    def superseded(self) -> list[str]:
        """List unreferenced version directories for the storage cleanup job.

        The latest complete version and any newer ones are excluded, since writes to them may be in progress.
        """
        current_version = next(self._complete_versions(), None)
        if current_version is None:
            return []
        referenced = (
            set(self._holders().values())
            if current_version.holds(PARTITION_LIST)
            else set()
        )
        names = Folder(self.spark, self.path).names(VERSION_PREFIX)
        return [
            f"{self.path}/{name}"
            for name in names
            if name < current_version.name and name not in referenced
        ]

    def _complete_versions(self) -> Iterator[Folder]:
        versions = Folder(self.spark, self.path).newest_versions()
        return (version for version in versions if version.holds(COMPLETE_MARKER))

    def _holders(self) -> dict[str, str]:
        """Map each partition value to the version that stores it. Only the latest manifest needs to be read."""
        current_version = next(self._complete_versions(), None)
        return (
            json.loads(current_version.read_file(PARTITION_LIST))
            if current_version
            else {}
        )

    def _live_folders(self) -> dict[str, str]:
        if self.partition_by is None:
            return {
                "": version.path for version in islice(self._complete_versions(), 1)
            }
        return {
            value: f"{self.path}/{name}/{self.partition_by}={value}"
            for value, name in self._holders().items()
        }

    def _publish(
        self,
        version: Folder,
        dropped_partitions: Iterable[object] = (),
        size: Sequence[int] | None = None,
    ) -> None:
        if self.partition_by is None:
            version.add_file(WRITTEN_SIZE, json.dumps(size or version.size()).encode())
        else:
            dropped_values = set(map(str, dropped_partitions))
            manifest = {
                value: name
                for value, name in self._holders().items()
                if value not in dropped_values
            }
            manifest |= {
                name.partition("=")[2]: version.name
                for name in version.names(f"{self.partition_by}=")
            }
            version.add_file(PARTITION_LIST, json.dumps(manifest).encode())
        version.add_marker(COMPLETE_MARKER)


def list_superseded_versions(
    spark: SparkSession, path: str, oldest_day: date = date.min
) -> list[str]:
    """Recursively list the superseded directories of all versioned tables at or below ``path``.

    Also includes partitions of streaming working tables older than ``oldest_day``. Once these are deleted,
    late-arriving rows for those days can no longer be matched with earlier rows.
    """
    names = Folder(spark, path).subfolders()
    if any(name.startswith(VERSION_PREFIX) for name in names):
        return VersionedTable(spark, path).superseded()
    if path.endswith(WORKING_SUFFIX):
        return [
            f"{path}/{name}"
            for name in names
            if "event_day=" < name < f"event_day={oldest_day}"
        ]
    return [
        stale_path
        for name in names
        for stale_path in list_superseded_versions(spark, f"{path}/{name}", oldest_day)
    ]


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Replace the versioned table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the minimum of ``lowest`` and the maximum of ``highest`` columns per key.

    Upserts only append, so their cost scales with the batch rather than the table. ``compact`` persists the
    merged state. Upserts are idempotent and order-independent.
    """

    table: VersionedTable
    keys: Sequence[str]
    lowest: Sequence[str] = ()
    highest: Sequence[str] = ()

    def upsert(self, df: DataFrame) -> None:
        self.table.append(df.select(*self.keys, *self.lowest, *self.highest))

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read merged rows, optionally prefiltering the scan by the keys in ``near``. Other keys may remain."""
        df = (
            self.table.read()
            if near is None
            else prefilter_by_keys(self.table.read(), near, self.keys)
        )
        agg_exprs = [F.min(name).alias(name) for name in self.lowest] + [
            F.max(name).alias(name) for name in self.highest
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def compact(self, keep: Column | None = None) -> None:
        """Rewrite as one row per key, filtered by ``keep``, if the table has doubled since the last compaction.

        This bounds the total rewrite cost at twice the upserted volume, regardless of table size.
        """
        if self.table.has_doubled():
            self.table.replace(self.read() if keep is None else self.read().where(keep))
