"""Threshold rule over sliding windows, to detect bursts that span tumbling window boundaries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from firstsight.functions.frames import drop_null_rows, build_string_schema
from firstsight.functions.times import (
    MINUTE,
    to_interval_string,
    is_within_lateness_limit,
    with_time_index,
)
from firstsight.operators.joins import null_safe_join
from firstsight.operators.novelty import (
    OCCURRENCE_SCHEMA,
    merge_occurrences,
    occurrences,
)
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import (
    WORKING_SUFFIX,
    AppendTable,
    UpsertTable,
    VersionedTable,
)
from firstsight.sources.feeds import WINDOWS_FAILURES
from firstsight.streaming.job import StreamJob, StreamStore, get_lookup_periods

WINDOW = timedelta(minutes=5)


class SlidingThreshold(StreamJob):
    """Alert on each window in which an ``actor`` has at least ``threshold`` distinct values of ``value_col``.

    Windows slide by one minute, and occurrences are stored per actor, value and minute. A micro-batch recomputes only
    the windows it affects. Counts never decrease, so alerts are emitted immediately and updated as more rows arrive.
    """

    def __init__(
        self, events: DataFrame, folder: str, actor: str, value_col: str, threshold: int
    ):
        super().__init__(
            drop_null_rows(events, [actor, value_col])
            .where(is_within_lateness_limit())
            .select(actor, value_col, "ts"),
            folder,
        )
        self.actor = actor
        self.counted = value_col
        self.threshold = threshold
        occurrence_schema = f"{build_string_schema([actor, value_col])}, {OCCURRENCE_SCHEMA}, event_minute bigint, event_day date"
        self.sightings = AppendTable(
            self.spark,
            self.path("sightings" + WORKING_SUFFIX),
            occurrence_schema,
            "event_day",
        )
        alert_schema = f"window_start timestamp_ntz, {build_string_schema([actor])}, distinct_values bigint, {OCCURRENCE_SCHEMA}"
        self.alerts = UpsertTable(
            VersionedTable(self.spark, self.path("alerts"), alert_schema),
            keys=["window_start", actor],
            lowest=["first_occurrence"],
            highest=["last_occurrence", "distinct_values"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        occurrence_keys = [self.actor, self.counted, "event_minute", "event_day"]
        batch_occurrences = materialize(
            occurrences(with_time_index(batch), occurrence_keys), "batch"
        )
        self.sightings.append(batch_occurrences)

        window_keys = ["window_start", self.actor]
        candidate_rows = _assign_windows(
            self.sightings.read(get_lookup_periods(batch_occurrences, WINDOW))
        )
        affected_rows = null_safe_join(
            candidate_rows,
            _assign_windows(batch_occurrences).select(window_keys).distinct(),
            window_keys,
            "left_semi",
        )
        counts = merge_occurrences(
            affected_rows,
            window_keys,
            count_distinct(self.counted).alias("distinct_values"),
        )
        self.alerts.upsert(counts.where(col("distinct_values") >= self.threshold))

    def compact(self) -> None:
        self.alerts.compact()

    def result(self) -> DataFrame:
        return self.alerts.read()


def _assign_windows(df: DataFrame) -> DataFrame:
    window = F.window(
        "first_occurrence", to_interval_string(WINDOW), to_interval_string(MINUTE)
    )
    return df.withColumn("window_start", window.start)


def stream_sliding_threshold(
    spark: SparkSession, data_dir: str, output: str | None = None, min_accounts: int = 5
) -> DataFrame:
    """Alert on addresses with failed logons for at least ``min_accounts`` accounts within five minutes."""
    failures = WINDOWS_FAILURES.rows(StreamStore(spark, data_dir))
    output = output or make_scratch_path(spark, "sliding-threshold")
    alerts = SlidingThreshold(
        failures, output, "attacker_address", "target_user_name", min_accounts
    ).catch_up()
    return alerts.select(
        "window_start",
        "attacker_address",
        col("distinct_values").alias("accounts"),
        col("first_occurrence").alias("first_ts"),
        col("last_occurrence").alias("last_ts"),
    )
