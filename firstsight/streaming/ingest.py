"""Exactly-once stream ingestion and record routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from firstsight.functions.frames import union_by_name
from firstsight.functions.times import is_within_lateness_limit, with_time_index
from firstsight.scratch import materialize, make_scratch_path
from firstsight.session import run_concurrently
from firstsight.sinks.tables import AppendTable
from firstsight.sources.feeds import VPN_ATTEMPTS, Feed
from firstsight.streaming.job import StreamJob, StreamStore, get_lookup_periods

ROUTES = ("accepted", "late", "filtered")


class IngestRouter(StreamJob):
    """Write each full record to one of the ``ROUTES``, checking the feed's conditions first and lateness second.

    Duplicates share the same ``ts``, so deduplication only reads the IDs stored for that time range, no matter how
    far apart the duplicates are delivered.
    """

    def __init__(self, events: DataFrame, folder: str, feed: Feed):
        lateness_route = when(is_within_lateness_limit(), "accepted").otherwise("late")
        route = when(feed.accepts(events.columns), lateness_route).otherwise("filtered")
        super().__init__(with_time_index(events.withColumn("route", route)), folder)
        self.outputs = {
            name: AppendTable(
                self.spark, self.path(name), self.events.schema, "event_day"
            )
            for name in ROUTES
        }

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = materialize(batch_df.distinct(), "batch")
        periods = get_lookup_periods(deduplicated_df)

        def write_route(route: str) -> None:
            self.outputs[route].append_new(
                deduplicated_df.where(col("route") == route),
                ["record_id"],
                among=periods,
            )

        run_concurrently(self.spark, write_route, ROUTES)

    def result(self) -> DataFrame:
        return union_by_name(
            run_concurrently(self.spark, AppendTable.read, self.outputs.values())
        )


def stream_ingest_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the VPN gateway stream exactly once and return each record with its route."""
    events = StreamStore(spark, data_dir).table(VPN_ATTEMPTS.table)
    routed_df = IngestRouter(
        events, output or make_scratch_path(spark, "gateway-intake"), VPN_ATTEMPTS
    ).catch_up()
    return routed_df.select("record_id", "ts", "operation", "target_user_name", "route")
