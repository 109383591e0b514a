"""A single archive of all event tables, partitioned by day, for month-long scans and backfills."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from firstsight.clock import DEFAULT_CLOCK, TICK, Period, RunClock, filter_by_periods
from firstsight.functions.times import event_day, with_time_index
from firstsight.scratch import make_scratch_path
from firstsight.sinks.tables import AppendTable
from firstsight.sources.schemas import EVENT_SCHEMAS, EVENT_TABLES
from firstsight.sources.stores import EVENT_KEY, EventStore, FolderStore

OVERLAP = timedelta(hours=6)


class ArchiveStore(EventStore):
    """Event store backed by the archive. Reads are pruned to the days and minutes that a job's periods overlap."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.path = path

    @cached_property
    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def offers(self, table: str, database: str | None = None) -> bool:
        return super().offers(table) or not self.table(table).isEmpty()

    def table(self, table: str, database: str | None = None) -> DataFrame:
        """Return a table's archived rows, with all archive columns if it has no declared schema."""
        df = self._rows.where(col("source_table") == table)
        if table not in EVENT_SCHEMAS:
            return df.drop("source_table")
        return df.select(*EVENT_SCHEMAS[table].names, "event_minute", "event_day")


def load_archive(
    store: EventStore,
    path: str,
    periods: Sequence[Period],
    tables: Sequence[str] = EVENT_TABLES,
) -> DataFrame:
    """Load possibly overlapping periods into the archive and return their row counts per table and day.

    Duplicates share the same ``ts``, so each batch is deduplicated against its own period only. Existing files are
    never rewritten.
    """
    events = store.all_events(tables)
    archive = AppendTable(
        store.spark,
        path,
        with_time_index(events).schema,
        "event_day",
        ["source_table", "ts"],
    )
    for period in periods:
        archive.append_new(
            with_time_index(filter_by_periods(events, period).distinct()),
            EVENT_KEY,
            among=[period],
        )

    group_keys = ["source_table", "event_day"]
    input_counts = (
        filter_by_periods(events, *periods)
        .groupBy("source_table", event_day())
        .agg(count("*").alias("offered_rows"))
    )
    archive_stats = (
        filter_by_periods(archive.read(periods), *periods)
        .groupBy(group_keys)
        .agg(
            count("*").alias("stored_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    duplicate_count = (col("offered_rows") - col("stored_rows")).alias("copies_dropped")
    return archive_stats.join(input_counts, group_keys).select(
        *archive_stats.columns, duplicate_count
    )


def event_archive_load(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    day: date | None = None,
    tables: Sequence[str] = EVENT_TABLES,
) -> DataFrame:
    """Archive all events in two overlapping batches: up to this morning, then from yesterday evening onward.

    If ``day`` is given, as in a nightly run, only that day is loaded.
    """
    full_load_periods = [
        Period(end=clock.midnight + OVERLAP - TICK),
        Period(clock.midnight - OVERLAP),
    ]
    periods = [Period.of_day(day)] if day else full_load_periods
    return load_archive(
        FolderStore(spark, data_dir),
        output or make_scratch_path(spark, "archive"),
        periods,
        tables,
    )
