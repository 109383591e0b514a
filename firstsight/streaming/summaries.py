"""Occurrence summaries maintained incrementally by streaming jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from firstsight.functions.frames import (
    collect_bounded,
    union_by_name,
    build_string_schema,
)
from firstsight.functions.times import (
    is_within_lateness_limit,
    month_earlier,
    slot_number,
    slot_start,
)
from firstsight.operators.novelty import (
    OCCURRENCE_SCHEMA,
    merge_occurrences,
    occurrences,
)
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import UpsertTable, VersionedTable
from firstsight.sources.feeds import (
    ACCOUNT_HOST,
    ACCOUNT_HOST_TYPE,
    UNIX_ATTEMPTS,
    WINDOWS_EVENTS,
    union_feeds,
)
from firstsight.streaming.job import StreamJob, StreamStore


class WindowSummaries(StreamJob):
    """Track the first occurrence, last occurrence and count of on-time rows per key and tumbling window.

    The table has one row per key and window, and each partition spans ``partition_duration``. A micro-batch
    atomically overwrites the partitions it affects. Use shorter partitions for higher-volume streams.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        keys: Sequence[str],
        window: timedelta = timedelta(minutes=5),
        partition_duration: timedelta = timedelta(days=1),
    ):
        self.keys = ["window_start", *keys]
        on_time_events = events.where(is_within_lateness_limit()).select(
            slot_start(col("ts"), window).alias("window_start"), *keys, "ts"
        )
        super().__init__(
            on_time_events.withColumn(
                "part", slot_number(col("window_start"), partition_duration)
            ),
            folder,
        )
        summary_schema = f"window_start timestamp_ntz, {build_string_schema(keys)}, {OCCURRENCE_SCHEMA}, row_count bigint"
        schema = f"{summary_schema}, batch_id bigint, part bigint"
        self.summaries = VersionedTable(
            self.spark, self.path("summaries"), schema, "part"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        group_cols = [*self.keys, "part"]
        merged = occurrences(batch, group_cols, count("*").alias("row_count"))
        if existing_partitions := set(self.summaries.partitions()):
            batch_summaries = materialize(merged, "batch")
            affected_partitions = {
                str(row.part)
                for row in collect_bounded(
                    batch_summaries.select("part").distinct(), "parts"
                )
            }
            stored_summaries = self.summaries.read(
                affected_partitions & existing_partitions
            )
            if not stored_summaries.where(col("batch_id") >= batch_id).isEmpty():
                return
            merged = merge_occurrences(
                union_by_name([stored_summaries, batch_summaries]),
                group_cols,
                F.sum("row_count").alias("row_count"),
            )
        self.summaries.replace(
            merged.withColumn("batch_id", lit(batch_id).cast("long"))
        )

    def result(self) -> DataFrame:
        return self.summaries.read().drop("batch_id", "part")


class LiveBaseline(StreamJob):
    """Track each key's last occurrence, expiring keys not seen within a month of the latest event."""

    def __init__(self, events: DataFrame, folder: str, keys: Sequence[str]):
        super().__init__(events.select(*keys, "ts"), folder)
        schema = f"{build_string_schema(keys)}, last_occurrence timestamp_ntz"
        table = VersionedTable(self.spark, self.path("baseline"), schema)
        self.baseline = UpsertTable(table, keys, highest=["last_occurrence"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.baseline.upsert(occurrences(batch, self.baseline.keys))

    def compact(self) -> None:
        self.baseline.compact(keep=self._is_current())

    def result(self) -> DataFrame:
        return self.baseline.read().where(self._is_current())

    def _is_current(self) -> Column:
        latest_ts = self.baseline.table.read().select(F.max("last_occurrence")).scalar()
        return col("last_occurrence") >= month_earlier(latest_ts)


def stream_five_minute_occurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the logon stream by account, host and five-minute window."""
    logons = WINDOWS_EVENTS.rows(StreamStore(spark, data_dir))
    return WindowSummaries(
        logons, output or make_scratch_path(spark, "window-summaries"), ACCOUNT_HOST
    ).catch_up()


def stream_baseline_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the Windows and Unix logon streams into the baseline, avoiding a nightly scan of the full month."""
    logons = union_feeds(StreamStore(spark, data_dir), WINDOWS_EVENTS, UNIX_ATTEMPTS)
    return LiveBaseline(
        logons, output or make_scratch_path(spark, "live-baseline"), ACCOUNT_HOST_TYPE
    ).catch_up()
