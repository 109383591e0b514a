"""Streaming detection of previously unseen keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct

from firstsight.clock import DEFAULT_CLOCK, TICK, Period, RunClock, filter_by_periods
from firstsight.functions.frames import union_by_name, build_string_schema
from firstsight.functions.keys import deterministic_id
from firstsight.functions.times import is_within_lateness_limit, subtract_months
from firstsight.operators.daily import (
    is_in_daily_baseline,
    aggregate_key_months,
    with_has_baseline,
)
from firstsight.operators.novelty import filter_unseen_keys
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import AppendTable, VersionedTable
from firstsight.sources.feeds import ACCOUNT_ADDRESS, MAIL, MAIL_PAIR, VPN_ATTEMPTS
from firstsight.streaming.job import StreamJob, StreamStore


def filter_live_rows(events: DataFrame, clock: RunClock) -> DataFrame:
    """Return rows that arrived after the baseline period and within the lateness limit."""
    return filter_by_periods(events, Period(clock.baseline.end + TICK)).where(
        is_within_lateness_limit()
    )


def load_or_create_baseline(keys: DataFrame, path: str) -> DataFrame:
    """Load the baseline, writing the distinct keys on the first run so that restarts reuse the same baseline."""
    table = VersionedTable(keys.sparkSession, path, keys.schema)
    if not table.exists():
        table.replace(keys.distinct())
    return table.read()


class NewKeyAlerts(StreamJob):
    """Append one alert per key missing from a fixed baseline month of ``history_df``, using its first on-time row."""

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        history_df: DataFrame,
        keys: Sequence[str],
        context_columns: Sequence[str] = (),
        clock: RunClock = DEFAULT_CLOCK,
    ):
        self.keys = list(keys)
        self.details = ["ts", "record_id", *context_columns]
        super().__init__(
            filter_live_rows(events, clock).select(*self.keys, *self.details), folder
        )
        self.baseline = load_or_create_baseline(
            filter_by_periods(history_df, clock.baseline).select(self.keys),
            self.path("baseline"),
        )
        self.cold_start = self.baseline.isEmpty()
        self.alerts = AppendTable(
            self.spark, self.path("anomalies"), self._identified(self.events).schema
        )

    def _identified(self, df: DataFrame) -> DataFrame:
        return df.withColumn("uuid", deterministic_id(*self.keys))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.cold_start:
            return
        earliest_df = batch_df.groupBy(self.keys).agg(
            F.min(struct(*self.details)).alias("earliest")
        )
        candidates_df = materialize(
            earliest_df.select(*self.keys, "earliest.*"), "batch"
        )
        # Treat past alerts as known keys. Like the baseline, they are filtered by the batch's keys without a shuffle.
        known_keys_df = union_by_name(
            [self.baseline, self.alerts.read().select(self.keys)]
        )
        self.alerts.append(
            self._identified(
                filter_unseen_keys(candidates_df, known_keys_df, self.keys)
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class RollingNovelty(StreamJob):
    """Detect each day's new keys against a rolling baseline of the preceding month, built from the stream itself.

    The stream must deliver complete days in date order. The state holds only each key's latest arrival time,
    and a key is evicted once that time falls outside the baseline window of every future day.
    """

    def __init__(self, events: DataFrame, folder: str, keys: Sequence[str]):
        self.keys = list(keys)
        super().__init__(events.select(*self.keys, "ts", "end_time"), folder)
        key_ddl = build_string_schema(keys)
        self.learned = VersionedTable(
            self.spark,
            self.path("baseline"),
            f"{key_ddl}, last_arrival timestamp_ntz, batch_id bigint, through date",
        )
        self.anomalies = VersionedTable(
            self.spark,
            self.path("anomalies"),
            f"event_day date, {key_ddl}, ts timestamp_ntz",
            "event_day",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        baseline_df = self.learned.read()
        progress = baseline_df.select("batch_id", "through").first()
        if progress and progress.batch_id >= batch_id:
            return
        key_months_df = materialize(aggregate_key_months(batch_df, self.keys), "batch")
        last_active_day = col("last_arrival").cast("date")
        first_day, last_day = key_months_df.select(
            F.min("event_day"), F.max(last_active_day)
        ).first()
        if first_day is None:
            return
        if progress and first_day <= progress.through:
            raise ValueError(
                f"rows of {first_day} arrived after the days through {progress.through} were closed"
            )

        history_df = union_by_name(
            [key_months_df, baseline_df.withColumn("event_day", last_active_day)]
        )
        unseen_df = history_df.withColumn(
            "known", is_in_daily_baseline(self.keys)
        ).where(~col("known") & col("timely"))
        arrivals_df = history_df.select(
            explode(array_compact(array("first_arrival", "last_arrival"))).alias("ts")
        )
        candidates_df = with_has_baseline(unseen_df, arrivals_df)
        self.anomalies.replace(
            candidates_df.where("has_baseline").select(
                "event_day", *self.keys, col("first_timely").alias("ts")
            )
        )

        # Write the baseline last, so a replay after a failure reads the old baseline and overwrites the same days.
        retention_cutoff = subtract_months(last_day + timedelta(days=1))
        retained_by_key = history_df.where(last_active_day >= retention_cutoff).groupBy(
            self.keys
        )
        self.learned.replace(
            retained_by_key.agg(
                F.max("last_arrival").alias("last_arrival")
            ).withColumns(
                {"batch_id": lit(batch_id).cast("long"), "through": lit(last_day)}
            )
        )

    def result(self) -> DataFrame:
        return self.anomalies.read()


def stream_new_recipients(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Alert once per sender-recipient pair in the mail stream not seen in the month before the job's first run."""
    events = MAIL.rows(StreamStore(spark, data_dir))
    history_df = MAIL.read(spark, data_dir)
    job = NewKeyAlerts(
        events,
        output or make_scratch_path(spark, "mail-stream"),
        history_df,
        MAIL_PAIR,
        ["message_id"],
        clock,
    )
    return job.catch_up().select(*MAIL_PAIR, "record_id", "ts", "message_id")


def stream_rolling_novelty(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect each day's new VPN addresses per account. The stream must deliver complete days in date order."""
    attempts_df = VPN_ATTEMPTS.rows(StreamStore(spark, data_dir, files_per_batch=None))
    return RollingNovelty(
        attempts_df,
        output or make_scratch_path(spark, "rolling-novelty"),
        ACCOUNT_ADDRESS,
    ).catch_up()
