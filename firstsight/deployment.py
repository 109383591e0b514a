"""A deployment of the scheduled jobs: rule and config files, event stores, and a state directory.

This is the entry point for the CLI and for Python tasks in a scheduler.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from firstsight.baselines.catalog_months import create_catalog_month_store
from firstsight.baselines.month_tables import MonthStore, build_month_tables
from firstsight.clock import INDEX_PREDICATES, RunClock
from firstsight.detection.catalog_runs import create_catalog_sink
from firstsight.detection.continuous import ContinuousJob
from firstsight.detection.exemptions import ExemptingSink
from firstsight.detection.failover import run_with_failover
from firstsight.detection.job import Findings
from firstsight.folders import child_path
from firstsight.functions.quoting import quoted
from firstsight.intake.archive import ArchiveStore
from firstsight.plans.reports import quarantine_rejected
from firstsight.plans.rulebook import UNROUTED, RuleBook
from firstsight.scratch import scratch_scope
from firstsight.settings import DEFAULT_ZONE
from firstsight.sinks.anomalies import AnomalySink, RoutedAnomalies
from firstsight.sinks.marks import WatermarkTable
from firstsight.sources.catalogs import (
    CatalogStore,
    get_configured_connections,
    own_catalog,
    register_catalog,
)
from firstsight.sources.configs import read_config_files
from firstsight.sources.files import DEFAULT_ENCODING
from firstsight.sources.marks import Watermarks, parse_watermarks, read_watermark_files
from firstsight.sources.rules import DEFAULT_DELIMITER, read_rule_file
from firstsight.sources.stores import EventStore, FolderStore
from firstsight.streaming.job import StreamStore
from firstsight.streaming.rulebook import (
    RuleBookStream,
    RuleKeyStream,
    ThresholdRuleStream,
)

log = logging.getLogger(__name__)

CATALOGS = "catalogs"
ARCHIVE_PREFIX = "archive:"


@dataclass(frozen=True)
class CatalogAccess:
    """Connection settings for the configured databases. Without a ``plugin``, the session catalog is used.

    If ``holds_months`` is set, monthly baseline tables are stored in the catalog instead of the state directory.
    """

    plugin: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    time_column: str = "ts"
    holds_months: bool = False


@dataclass(frozen=True)
class Deployment:
    """Configures and runs the scheduled jobs. ``config_files`` maps each config name to its path.

    Each entry in ``events`` is a directory of tables, ``archive:FOLDER`` or ``catalogs``. The first is the primary
    store, and the rest are standbys for the baseline and detection jobs. Any table named in the config can be a source.

    ``encoding`` applies to the rule and config files. ``zone`` is the site's time zone, as a region ID or an offset.
    ``exemptions`` is the path to a Parquet table of actors whose anomalies are suppressed.
    """

    spark: SparkSession
    rule_file: str
    config_files: Mapping[str, str]
    events: Sequence[str]
    state: str
    catalogs: CatalogAccess = field(default_factory=CatalogAccess)
    encoding: str = DEFAULT_ENCODING
    delimiter: str = DEFAULT_DELIMITER
    zone: str = DEFAULT_ZONE
    exemptions: str | None = None

    @property
    def months(self) -> MonthStore:
        if self.catalogs.holds_months:
            return create_catalog_month_store(self._catalog_store())
        return MonthStore.under(self.spark, child_path(self.state, "months"))

    @property
    def marks(self) -> WatermarkTable:
        return WatermarkTable(self.spark, child_path(self.state, "marks"))

    def rejected_rules(self) -> DataFrame:
        """Validate the rule file, quarantine rejected lines, and return their validation errors."""
        lines_df = self._rule_lines()
        validated_df = self._sources(self._store(self.events[0])).check(
            lines_df, self.delimiter
        )
        quarantine_rejected(
            validated_df, lines_df, child_path(self.state, "rejected_rules")
        )
        return validated_df.where(isnotnull("problem")).select(
            "line_no", "anomaly_code", "problem"
        )

    def build_baseline(
        self, clock: RunClock, incremental: bool = False, keys_only: bool = False
    ) -> None:
        """Run the nightly baseline job. Detection needs only the keys; context columns support ad hoc queries."""

        def build_tables(store: EventStore) -> None:
            rulebook = self._book(store)
            build_month_tables(
                rulebook.without_context() if keys_only else rulebook,
                clock,
                self.months,
                incremental,
            )

        run_with_failover(self._stores(), build_tables)

    def detect(self, clock: RunClock, write_to_catalogs: bool = False) -> AnomalySink:
        """Run the detection job once, catching up from the previous run, and return the sink it wrote to."""

        def run_detection(store: EventStore) -> tuple[ContinuousJob, Findings]:
            rulebook = self._book(store).with_class_context()
            job = ContinuousJob(
                rulebook,
                self._sink(rulebook, write_to_catalogs),
                self.marks,
                self.months,
            )
            return job, job.find(clock)

        with scratch_scope(self.spark):
            job, findings = run_with_failover(self._stores(), run_detection).result
            job.commit(findings)
        return job.sink

    def adopt_marks(self, watermark_dir: str) -> Watermarks:
        """Import watermarks from a directory of JSON files, keeping any stored watermarks that are later."""
        watermark_keys = {
            source.mark_key
            for source in self._sources(self._store(self.events[0])).sources
        }
        return self.marks.advance(
            parse_watermarks(
                read_watermark_files(self.spark, watermark_dir, watermark_keys),
                self.zone,
            )
        )

    def streams(self, clock: RunClock) -> list[RuleKeyStream]:
        """Return the run date's streaming jobs, one per rule type with a monitored source in the primary store."""
        store = self._store(self.events[0])
        if not isinstance(store, FolderStore):
            raise ValueError("only a folder of tables can be read as a stream")
        rulebook = self._book(store)
        stream_store = StreamStore(self.spark, store.data_dir)
        jobs = [
            RuleBookStream(
                rulebook,
                stream_store,
                child_path(self.state, f"stream-{clock.day}"),
                clock,
            ),
            ThresholdRuleStream(
                rulebook,
                stream_store,
                child_path(self.state, f"threshold-stream-{clock.day}"),
                clock,
            ),
        ]
        return [job for job in jobs if job.book.watched_sources]

    def _rule_lines(self) -> DataFrame:
        return read_rule_file(self.spark, self.rule_file, self.encoding)

    def _configs(self) -> DataFrame:
        return read_config_files(self.spark, self.config_files, self.encoding)

    def _sources(self, store: EventStore) -> RuleBook:
        return RuleBook.configured(store, self._configs())

    def _book(self, store: EventStore) -> RuleBook:
        rulebook = (
            self._sources(store)
            .with_rule_file(self._rule_lines(), self.delimiter)
            .require_rules()
        )
        if isinstance(store, FolderStore):
            for table in sorted(
                {source.feed.table for source in rulebook.watched_sources}
            ):
                if INDEX_PREDICATES.keys().isdisjoint(store.table(table).columns):
                    log.warning(
                        "%s has no time index, so every run scans all of it", table
                    )
        return rulebook

    def _sink(self, rulebook: RuleBook, write_to_catalogs: bool) -> AnomalySink:
        anomalies_dir = child_path(self.state, "anomalies")
        if write_to_catalogs:
            sink = create_catalog_sink(
                rulebook, self._catalog_store(), child_path(anomalies_dir, UNROUTED)
            )
        else:
            sink = RoutedAnomalies.under(rulebook, anomalies_dir)
        if self.exemptions is None:
            return sink
        return ExemptingSink.before(
            sink,
            self.spark.read.parquet(self.exemptions),
            child_path(self.state, "hidden"),
        )

    def _stores(self) -> dict[str, EventStore]:
        return {location: self._store(location) for location in self.events}

    def _store(self, location: str) -> EventStore:
        if location.startswith(ARCHIVE_PREFIX):
            return ArchiveStore(self.spark, location.removeprefix(ARCHIVE_PREFIX))
        return (
            self._catalog_store()
            if location == CATALOGS
            else FolderStore(self.spark, location, any_table=True)
        )

    def _catalog_store(self) -> CatalogStore:
        if self.catalogs.plugin is None:
            return CatalogStore(
                self.spark, quoted, self.catalogs.time_column, self.zone
            )
        for connection in get_configured_connections(self._configs()):
            register_catalog(
                self.spark, connection, self.catalogs.plugin, self.catalogs.options
            )
        return CatalogStore(
            self.spark, own_catalog, self.catalogs.time_column, self.zone
        )
