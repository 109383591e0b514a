"""Nightly job that aggregates each anomaly class's trailing month of events into its monthly baseline table."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from firstsight.clock import DEFAULT_CLOCK, TICK, Period, RunClock, filter_by_periods
from firstsight.folders import Folder, child_path
from firstsight.functions.frames import (
    union_by_name,
    union_or_empty,
    build_string_schema,
)
from firstsight.functions.keys import short_digest, deterministic_id
from firstsight.functions.times import timestamp_ntz_lit
from firstsight.operators.novelty import merge_occurrences, occurrences
from firstsight.plans.rulebook import RuleBook, load_rulebook
from firstsight.plans.scans import SOURCE_KEY, scan_sources
from firstsight.scratch import make_scratch_path
from firstsight.session import run_concurrently
from firstsight.sinks.tables import VersionedTable

NIGHTLY_BUILD_TIME = time(2, 0)
RETENTION = timedelta(days=1)
BUILD_LABEL_FORMAT = "%Y%m%dT%H%M%S%f"
KEYS_SUFFIX = "_keys"

MONTH_ROWS_SCHEMA = (
    "anomaly_class string, product string, source_table string, carried_values array<string>, "
    "month_table string, ts timestamp_ntz, last_occurrence timestamp_ntz, uuid string"
)


@dataclass(frozen=True)
class BaselineBuild:
    """The stored rows of one build, which ``covers`` a period ending at midnight."""

    rows: DataFrame
    covers: Period
    sources_id: str | None
    is_empty: bool

    def known_in(self, period: Period) -> DataFrame:
        """Return the rows last seen at or after the start of ``period``, regardless of their first occurrence."""
        return self.rows.where(
            col("last_occurrence") >= timestamp_ntz_lit(period.start)
        )

    def missing_from(self, period: Period) -> list[Period]:
        """Return the leading and trailing intervals of ``period`` that this build does not cover."""
        before = Period(period.start, min(self.covers.start - TICK, period.end))
        after = Period(max(self.covers.end + TICK, period.start), period.end)
        return [gap for gap in (before, after) if gap.start <= gap.end]


class MonthlyBaselineTable(ABC):
    """Storage for the builds of a monthly baseline. A build becomes visible only once it is complete."""

    @abstractmethod
    def add(self, df: DataFrame, built_at: datetime) -> None:
        """Append a build, replacing any existing build with the same ``built_at``."""

    @abstractmethod
    def expire(self, now: datetime, retention: timedelta = RETENTION) -> None:
        """Remove builds whose age is at least ``retention``, without rewriting any rows."""

    @abstractmethod
    def builds(self) -> list[datetime]:
        """Return the timestamps of the stored builds, oldest first."""

    @abstractmethod
    def read(self, built_at: datetime) -> DataFrame:
        """Read the rows of one build."""

    def newest(self, now: datetime, columns: Sequence[str]) -> BaselineBuild | None:
        """Return the latest build as of ``now``, or ``None`` if there is none or it lacks a required column."""
        built_at = max(
            (built_at for built_at in self.builds() if built_at <= now), default=None
        )
        df = self.read(built_at) if built_at else None
        if df is None or not {*columns, "month_start"} <= set(df.columns):
            return None
        clock = RunClock(built_at)
        metadata = df.select("month_start", "sources_id").first()
        start, sources_id = metadata or (clock.baseline.start, None)
        return BaselineBuild(
            df, Period(start, clock.midnight), sources_id, is_empty=metadata is None
        )


class FolderMonthlyBaselineTable(MonthlyBaselineTable):
    """Stores each build as a partition of a versioned table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._table = VersionedTable(spark, path, schema, partition_by="build")

    def add(self, df: DataFrame, built_at: datetime) -> None:
        self._table.replace_partition(
            df.withColumn("built_at", timestamp_ntz_lit(built_at)),
            built_at.strftime(BUILD_LABEL_FORMAT),
        )

    def expire(self, now: datetime, retention: timedelta = RETENTION) -> None:
        expired = [
            built_at.strftime(BUILD_LABEL_FORMAT)
            for built_at in self.builds()
            if built_at <= now - retention
        ]
        if expired:
            self._table.drop_partitions(expired)

    def builds(self) -> list[datetime]:
        return [
            datetime.strptime(label, BUILD_LABEL_FORMAT)
            for label in self._table.partitions()
        ]

    def read(self, built_at: datetime | None = None) -> DataFrame:
        """Read one build, or all builds if ``built_at`` is omitted."""
        return self._table.read(
            [built_at.strftime(BUILD_LABEL_FORMAT)] if built_at else None
        )


@dataclass(frozen=True)
class MonthStore:
    """Locates the monthly baseline tables, the only state shared by the nightly job and detection.

    ``open_table`` returns a table scoped to one anomaly class, since classes with different columns may share a table.
    """

    open_table: Callable[[str, str], MonthlyBaselineTable]

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "MonthStore":
        return cls(
            lambda name, anomaly_class: FolderMonthlyBaselineTable(
                spark, child_path(child_path(root, name), anomaly_class)
            )
        )

    def table_of(self, rulebook: RuleBook, anomaly_class: str) -> MonthlyBaselineTable:
        return self.open_table(rulebook.month_tables[anomaly_class], anomaly_class)

    def keys_of(self, rulebook: RuleBook, anomaly_class: str) -> MonthlyBaselineTable:
        """Open the keys-only table. With context columns, the full table can have nearly one row per raw event."""
        return self.open_table(
            rulebook.month_tables[anomaly_class] + KEYS_SUFFIX, anomaly_class
        )

    def newest_keys(
        self, rulebook: RuleBook, anomaly_class: str, now: datetime
    ) -> BaselineBuild | None:
        """Return the latest build as of ``now``, provided it has the class's key columns.

        The smaller keys-only table is preferred if both tables contain the build.
        """
        tables = self.keys_of(rulebook, anomaly_class), self.table_of(
            rulebook, anomaly_class
        )
        latest = max(
            tables,
            key=lambda table: [
                built_at for built_at in table.builds() if built_at <= now
            ][-1:],
        )
        return latest.newest(now, rulebook.key_columns(anomaly_class))


def aggregate_baseline(
    rulebook: RuleBook,
    anomaly_class: str,
    period: Period,
    previous: BaselineBuild | None = None,
) -> DataFrame:
    """Aggregate the first and last occurrence per source and combination of the class's key and context columns.

    Given a ``previous`` build, only the events it does not cover are read. The combinations and their last
    occurrences are the same either way, but a first occurrence may then precede the period.
    """
    columns = rulebook.carried_columns(anomaly_class)
    group_columns = [*SOURCE_KEY, *columns]
    if previous:
        increments = [
            aggregate_baseline(rulebook, anomaly_class, gap)
            for gap in previous.missing_from(period)
        ]
        return merge_occurrences(
            union_by_name([previous.known_in(period), *increments]), group_columns
        )
    events = scan_sources(
        rulebook,
        rulebook.sources_of(anomaly_class),
        lambda source: filter_by_periods(
            source.feed.rows(rulebook.store), period
        ).select(*columns, "ts"),
        f"{build_string_schema(columns)}, ts timestamp_ntz",
    )
    return occurrences(events, group_columns)


def build_month_tables(
    rulebook: RuleBook,
    clock: RunClock,
    month_store: MonthStore,
    incremental: bool = False,
) -> None:
    """Add this run's build to the monthly baseline table of every class that has one, then remove expired builds.

    An ``incremental`` build starts from the previous one, so it reads a day of events instead of a month. A class is
    still rebuilt in full if its sources have changed or its rules require an additional column.
    """
    period = Period(clock.baseline.start, clock.midnight)

    def build_class_tables(anomaly_class: str) -> None:
        table = month_store.table_of(rulebook, anomaly_class)
        columns = rulebook.carried_columns(anomaly_class)
        sources_id = short_digest(rulebook.sources_of(anomaly_class))
        previous = table.newest(clock.run_time, columns) if incremental else None
        if previous and previous.sources_id != sources_id:
            previous = None
        metadata = {
            "month_start": timestamp_ntz_lit(period.start),
            "sources_id": lit(sources_id),
        }
        uuid = deterministic_id(
            timestamp_ntz_lit(clock.run_time), *SOURCE_KEY, array(*columns)
        )
        table.add(
            aggregate_baseline(rulebook, anomaly_class, period, previous).withColumns(
                {"uuid": uuid, **metadata}
            ),
            clock.run_time,
        )
        keys = rulebook.key_columns(anomaly_class)
        key_table = month_store.keys_of(rulebook, anomaly_class)
        if keys != columns:
            key_table.add(
                merge_occurrences(table.read(clock.run_time), keys).withColumns(
                    metadata
                ),
                clock.run_time,
            )
        table.expire(clock.run_time)
        key_table.expire(clock.run_time)

    run_concurrently(
        rulebook.spark, build_class_tables, rulebook.classes_with_month_table
    )


def read_stored_builds(
    rulebook: RuleBook, clock: RunClock, month_store: MonthStore
) -> DataFrame:
    """Union one run's builds from all baseline tables, packing each class's key and context columns into an array."""

    def read_build(anomaly_class: str) -> DataFrame:
        build_df = month_store.table_of(rulebook, anomaly_class).read(clock.run_time)
        return build_df.select(
            *SOURCE_KEY,
            array(*rulebook.carried_columns(anomaly_class)).alias("carried_values"),
            lit(rulebook.month_tables[anomaly_class]).alias("month_table"),
            col("first_occurrence").alias("ts"),
            "last_occurrence",
            "uuid",
        )

    builds = run_concurrently(
        rulebook.spark, read_build, rulebook.classes_with_month_table
    )
    return union_or_empty(rulebook.spark, builds, MONTH_ROWS_SCHEMA)


def baseline_build(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Aggregate the past month of every source into its class's baseline table, and return the stored rows."""
    rulebook = load_rulebook(spark, data_dir)
    month_store = MonthStore.under(
        spark, output or make_scratch_path(spark, "month-tables")
    )
    build_month_tables(rulebook, clock, month_store)
    return read_stored_builds(rulebook, clock, month_store)


def baseline_build_incremental(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Build the baseline tables from the previous night's build plus one day of events, and return the stored rows.

    The previous night's tables are built first if ``output`` does not exist yet.
    """
    rulebook = load_rulebook(spark, data_dir)
    output = output or make_scratch_path(spark, "month-tables")
    month_store = MonthStore.under(spark, output)
    if not Folder(spark, output).exists():
        build_month_tables(
            rulebook,
            clock.earlier(timedelta(days=1)).at(NIGHTLY_BUILD_TIME),
            month_store,
        )
    build_month_tables(rulebook, clock, month_store, incremental=True)
    return read_stored_builds(rulebook, clock, month_store).drop("uuid")
