"""Streaming evaluation of the full rule book, with support for restarts and rule changes."""

import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from firstsight.clock import DEFAULT_CLOCK, RunClock
from firstsight.folders import Folder, child_path
from firstsight.functions.frames import union_or_empty
from firstsight.functions.keys import any_of, short_digest
from firstsight.functions.quoting import quoted
from firstsight.functions.times import slot_start, with_time_index
from firstsight.operators.joins import null_safe_join
from firstsight.operators.novelty import (
    OCCURRENCE_SCHEMA,
    filter_unseen_keys,
    occurrences,
)
from firstsight.plans.rulebook import RuleBook, load_rulebook
from firstsight.plans.scans import (
    RULE_KEY,
    RULE_KEY_SCHEMA,
    scan_rule_rows,
    with_rule_details,
    drop_products_without_baseline,
)
from firstsight.plans.validation import AGGREGATE, LISTLIKE
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import (
    COMPLETE_MARKER,
    WORKING_SUFFIX,
    AppendTable,
    UpsertTable,
    VersionedTable,
)
from firstsight.sources.stores import EventStore
from firstsight.streaming.job import StreamJob, StreamStore, get_lookup_periods
from firstsight.streaming.novelty import filter_live_rows, load_or_create_baseline

TABLE_MANIFEST_FILE = "tables.json"
BURST_KEY = ["slot_start", "anomaly_code", "product", "target_value"]
BURST_SCHEMA = (
    "slot_start timestamp_ntz, anomaly_code string, product string, target_value string, "
    "anomaly string, ts timestamp_ntz, recent_keys bigint"
)


class RuleKeyStream(StreamJob):
    """Base job whose batches hold ``ts`` and ``RULE_KEY`` for each on-time event and each rule of its class.

    Rules may change between runs: tables already being streamed resume from their checkpoint, and newly added tables
    are read from the end of the baseline period.
    """

    def __init__(
        self, book: RuleBook, stream_store: EventStore, folder: str, clock: RunClock
    ):
        self.book = book

        def build_key_stream(tables: Sequence[str]) -> DataFrame:
            key_dfs = (
                self._keys(table, filter_live_rows(stream_store.table(table), clock))
                for table in tables
            )
            return union_or_empty(
                book.spark, key_dfs, f"ts timestamp_ntz, {RULE_KEY_SCHEMA}"
            )

        required_tables = {source.feed.table for source in book.watched_sources}
        first, *rest = _resolve_table_groups(
            Folder(book.spark, child_path(folder, "tables")), required_tables
        ) or [[]]
        super().__init__(build_key_stream(first), folder, *map(build_key_stream, rest))

    def _keys(self, table: str, events: DataFrame) -> DataFrame:
        """Extract ``ts`` and ``RULE_KEY`` for each row, source and rule in a single pass over the table."""
        sources = [
            source for source in self.book.watched_sources if source.feed.table == table
        ]
        predicates = [source.feed.accepts(events.columns) for source in sources]
        key_structs = [
            when(
                predicate,
                struct(
                    lit(rule.code),
                    lit(source.product),
                    array(*map(quoted, rule.key_fields)),
                ),
            )
            for source, predicate in zip(sources, predicates)
            for rule in self.book.rules_of(source.anomaly_class)
        ]
        exploded_keys = inline(
            array(*key_structs).cast(f"array<struct<{RULE_KEY_SCHEMA}>>")
        )
        filtered_df = events.where(any_of(predicates)) if sources else events
        return filtered_df.select("ts", exploded_keys).where(isnotnull("anomaly_code"))


class RuleBookStream(RuleKeyStream):
    """Evaluate all novelty rules on ``stream_store`` against a fixed baseline month from the rule book's store.

    Emits one anomaly per key or, if ``window`` is set, per key and tumbling window. Windows are never finalized, so
    sources can lag arbitrarily far behind one another.
    """

    def __init__(
        self,
        book: RuleBook,
        stream_store: EventStore,
        folder: str,
        clock: RunClock = DEFAULT_CLOCK,
        window: timedelta | None = None,
    ):
        super().__init__(
            drop_products_without_baseline(book.only(LISTLIKE), clock.baseline),
            stream_store,
            folder,
            clock,
        )
        self.periods = {"window_start": slot_start(col("ts"), window)} if window else {}
        keys_df = scan_rule_rows(self.book, clock.baseline).select(RULE_KEY)
        self.baseline = load_or_create_baseline(
            keys_df,
            self.path(f"baseline-{short_digest(self.book.rules, self.book.sources)}"),
        )
        window_ddl = "".join(f"{name} timestamp_ntz, " for name in self.periods)
        schema = f"{window_ddl}{RULE_KEY_SCHEMA}, {OCCURRENCE_SCHEMA}, anomaly string"
        self.anomalies = UpsertTable(
            VersionedTable(self.spark, self.path("anomalies"), schema),
            keys=[*self.periods, *RULE_KEY],
            lowest=["anomaly", "first_occurrence"],
            highest=["last_occurrence"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = materialize(
            occurrences(batch_df.withColumns(self.periods), [*self.periods, *RULE_KEY]),
            "batch",
        )
        unseen_df = filter_unseen_keys(candidates_df, self.baseline, RULE_KEY)
        self.anomalies.upsert(with_rule_details(unseen_df, self.book))

    def compact(self) -> None:
        self.anomalies.compact()

    def result(self) -> DataFrame:
        return self.anomalies.read()


class ThresholdRuleStream(RuleKeyStream):
    """Evaluate all aggregate rules on ``stream_store``, with one anomaly per rule, product, actor and tumbling window.

    Each batch stores its distinct keys and recomputes counts only for the actors and windows it affects. An anomaly is
    emitted as soon as the threshold is reached, and later rows update its count regardless of arrival order.
    """

    def __init__(
        self,
        book: RuleBook,
        stream_store: EventStore,
        folder: str,
        clock: RunClock = DEFAULT_CLOCK,
    ):
        super().__init__(book.only(AGGREGATE), stream_store, folder, clock)
        self.slot = clock.recent_length
        schema = f"slot_start timestamp_ntz, {RULE_KEY_SCHEMA}, ts timestamp_ntz, event_minute bigint, event_day date"
        self.sightings = AppendTable(
            self.spark, self.path("sightings" + WORKING_SUFFIX), schema, "event_day"
        )
        table = VersionedTable(self.spark, self.path("anomalies"), BURST_SCHEMA)
        self.anomalies = UpsertTable(
            table, BURST_KEY, lowest=["anomaly", "ts"], highest=["recent_keys"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        by_slot_and_key = batch_df.groupBy(
            slot_start(col("ts"), self.slot).alias("slot_start"), *RULE_KEY
        )
        keys_df = materialize(
            with_time_index(by_slot_and_key.agg(F.min("ts").alias("ts")), "slot_start"),
            "batch",
        )
        self.sightings.append(keys_df)

        affected_df = with_rule_details(keys_df, self.book).select(BURST_KEY).distinct()
        state_df = with_rule_details(
            self.sightings.read(get_lookup_periods(keys_df)), self.book
        )
        by_burst = null_safe_join(
            state_df, affected_df, BURST_KEY, "left_semi"
        ).groupBy(*BURST_KEY, "anomaly", "threshold")
        counts_df = by_burst.agg(
            count_distinct("key_values").alias("recent_keys"), F.min("ts").alias("ts")
        )
        self.anomalies.upsert(counts_df.where(col("recent_keys") >= col("threshold")))

    def compact(self) -> None:
        self.anomalies.compact()

    def result(self) -> DataFrame:
        return self.anomalies.read()


def _resolve_table_groups(
    manifest_dir: Folder, required_tables: set[str]
) -> list[list[str]]:
    """Return each stream's table group from the manifest, adding and saving a group for any newly required tables.

    A checkpoint is only valid for the exact tables its stream started with, so existing groups never change.
    """
    current = next(
        (
            version
            for version in manifest_dir.newest_versions()
            if version.holds(COMPLETE_MARKER)
        ),
        None,
    )
    groups = json.loads(current.read_file(TABLE_MANIFEST_FILE)) if current else []
    if new_tables := sorted(required_tables.difference(*groups)):
        groups.append(new_tables)
        version = manifest_dir.next_version()
        version.add_file(TABLE_MANIFEST_FILE, json.dumps(groups).encode())
        version.add_marker(COMPLETE_MARKER)
    return groups


def stream_all_rules(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Stream every source through all novelty rules. Reusing ``output`` resumes from the last checkpoint."""
    book = load_rulebook(spark, data_dir)
    output = output or make_scratch_path(spark, "rule-stream")
    anomalies_df = RuleBookStream(
        book, StreamStore(spark, data_dir), output, clock
    ).catch_up()
    return anomalies_df.withColumnRenamed("first_occurrence", "ts")


def stream_window_alerts(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Return the rule keys missing from the baseline for each five-minute window after it, including the latest."""
    book = load_rulebook(spark, data_dir)
    output = output or make_scratch_path(spark, "window-alerts")
    job = RuleBookStream(
        book, StreamStore(spark, data_dir), output, clock, window=clock.recent_length
    )
    return job.catch_up().drop("anomaly")


def stream_threshold_rules(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Run all aggregate rules on every source stream. Return actors reaching a threshold in a window since midnight."""
    book = load_rulebook(spark, data_dir)
    output = output or make_scratch_path(spark, "threshold-stream")
    return ThresholdRuleStream(
        book, StreamStore(spark, data_dir), output, clock
    ).catch_up()
