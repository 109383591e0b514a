"""Join the VPN gateway and logon streams to enrich tunneled logons with their external source address."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstsight.functions.frames import drop_null_rows, union_by_name
from firstsight.functions.times import with_time_index
from firstsight.operators.timejoins import join_adjacent_slots
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import WORKING_SUFFIX, AppendTable
from firstsight.sources.feeds import VPN_GRANTS, WINDOWS_LOGONS
from firstsight.streaming.job import StreamJob, StreamStore, get_lookup_periods

TUNNEL_KEY = ["target_user_name", "tunnel_address"]
MATCH_SCHEMA = (
    "grant_id bigint, logon_id bigint, target_user_name string, outside_address string, device_host string, "
    "grant_ts timestamp_ntz, logon_ts timestamp_ntz, event_minute bigint, event_day date"
)


class TunnelMatcher(StreamJob):
    """Match each logon to the VPN grants that assigned its source address to the account up to ``max_delay`` earlier.

    Both streams are persisted on arrival, partitioned by day. Each micro-batch is joined to the stored rows that are
    close in event time, so matches do not depend on arrival order or on the lag between the streams.
    """

    def __init__(
        self,
        grants: DataFrame,
        logons: DataFrame,
        folder: str,
        max_delay: timedelta = timedelta(minutes=30),
    ):
        def to_common_schema(
            events: DataFrame, side: str, tunnel_address_col: str, endpoint_col: str
        ) -> DataFrame:
            return drop_null_rows(
                events, ["target_user_name", tunnel_address_col]
            ).select(
                lit(side).alias("side"),
                "record_id",
                "ts",
                "target_user_name",
                col(tunnel_address_col).alias("tunnel_address"),
                col(endpoint_col).alias("place"),
            )

        streams = [
            to_common_schema(grants, "grant", "target_address", "attacker_address"),
            to_common_schema(logons, "logon", "attacker_address", "device_host"),
        ]
        super().__init__(with_time_index(union_by_name(streams)), folder)
        self.max_delay = max_delay
        state_path = self.path("arrived" + WORKING_SUFFIX)
        self.arrived = AppendTable(
            self.spark, state_path, self.events.schema, "event_day", ["side"]
        )
        self.matches = AppendTable(
            self.spark, self.path("matches"), MATCH_SCHEMA, "event_day"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch.distinct(), "batch")
        lookup_periods = get_lookup_periods(new_events, self.max_delay)
        stored_events = self.arrived.read(lookup_periods)
        matches = union_by_name(
            [
                self._pairs(new_events, union_by_name([new_events, stored_events])),
                self._pairs(stored_events, new_events),
            ]
        )
        self.matches.append_new(
            matches.distinct(), ["grant_id", "logon_id"], among=lookup_periods
        )
        self.arrived.append(new_events)

    def _pairs(self, grant_source: DataFrame, logon_source: DataFrame) -> DataFrame:
        def select_side(df: DataFrame, side: str, endpoint_col: str) -> DataFrame:
            side_df = df.where(col("side") == side).select(
                *TUNNEL_KEY, "record_id", "ts", "place"
            )
            return side_df.toDF(*TUNNEL_KEY, f"{side}_id", f"{side}_ts", endpoint_col)

        grants = select_side(grant_source, "grant", "outside_address")
        logons = select_side(logon_source, "logon", "device_host")
        pairs = join_adjacent_slots(
            grants, logons, TUNNEL_KEY, "grant_ts", "logon_ts", self.max_delay
        )
        within_max_delay = col("logon_ts").between(
            col("grant_ts"), col("grant_ts") + lit(self.max_delay)
        )
        return with_time_index(pairs.where(within_max_delay), "logon_ts")

    def result(self) -> DataFrame:
        return self.matches.read().drop("event_minute", "event_day")


def stream_vpn_logon_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the VPN grant and logon streams, and return the stored matches."""
    store = StreamStore(spark, data_dir)
    output = output or make_scratch_path(spark, "tunnel-matches")
    return TunnelMatcher(
        VPN_GRANTS.rows(store), WINDOWS_LOGONS.rows(store), output
    ).catch_up()
