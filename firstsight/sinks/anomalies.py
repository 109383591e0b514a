"""Anomaly sinks. Keys and context are stored as arrays; destination tables also store them as named columns."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, get, lit

from firstsight.clock import Period
from firstsight.folders import child_path
from firstsight.functions.frames import (
    to_nullable_schema,
    collect_bounded,
    create_local_df,
    union_or_empty,
    build_string_schema,
)
from firstsight.functions.quoting import quoted, text_literal
from firstsight.plans.rulebook import Rule, RuleBook
from firstsight.plans.scans import RULE_KEY, RULE_SCOPE
from firstsight.scratch import materialize
from firstsight.session import run_concurrently
from firstsight.sinks.tables import Appendable, AppendTable

ANOMALY_SCHEMA = (
    "uuid string, anomaly_code string, anomaly string, product string, target_value string, "
    "key_fields array<string>, key_values array<string>, context_fields array<string>, context_values array<string>, "
    "ts timestamp_ntz, record_id bigint, recent_keys bigint, baseline_keys bigint, baseline_from string, "
    "source_table string, period_start timestamp_ntz, run_time timestamp_ntz, run_day date"
)
REVIEW_ORDERS = ("newest", "actor")


class AnomalySink(Protocol):
    def write(self, anomalies_df: DataFrame, run_day: date) -> None:
        """Write one run's anomalies, skipping any whose ``uuid`` is already stored."""

    def read(self, run_day: date | None = None) -> DataFrame:
        """Read the anomalies for ``run_day``, or all anomalies if it is omitted."""


@dataclass(frozen=True)
class AnomalyTable:
    """A sink that writes all anomalies to a single table."""

    table: Appendable

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, schema: str = ANOMALY_SCHEMA
    ) -> "AnomalyTable":
        return cls(AppendTable(spark, path, schema, day_column="run_day"))

    def write(self, anomalies_df: DataFrame, run_day: date) -> None:
        self.table.append_new(anomalies_df, ["uuid"], among=[Period.of_day(run_day)])

    def read(self, run_day: date | None = None) -> DataFrame:
        return self.table.read([Period.of_day(run_day)])


@dataclass(frozen=True)
class RoutedAnomalies:
    """A sink with one table per rule book destination, opened with ``open_table(destination, schema)``.

    Each table extends ``ANOMALY_SCHEMA`` with a string column per key or context field of the classes routed to it.
    """

    book: RuleBook
    open_table: Callable[[str, str], AnomalyTable]

    @classmethod
    def under(cls, rulebook: RuleBook, root: str) -> "RoutedAnomalies":
        return cls(
            rulebook,
            lambda name, schema: AnomalyTable.at(
                rulebook.spark, child_path(root, name), schema
            ),
        )

    def write(self, anomalies_df: DataFrame, run_day: date) -> None:
        spark = self.book.spark
        routes_df = create_local_df(
            spark,
            self._routes(),
            "anomaly_code string, product string, destination string",
        )
        routed_df = materialize(
            anomalies_df.join(broadcast(routes_df), RULE_SCOPE), "routed-anomalies"
        )
        field_map_sql = "map_from_arrays(key_fields || context_fields, key_values || context_values)"

        def write_destination(destination: str) -> None:
            field_exprs = [
                f"{field_map_sql}[{text_literal(name)}] AS {quoted(name)}"
                for name in self._carried(destination)
            ]
            destination_df = routed_df.where(col("destination") == destination)
            self._table(destination).write(
                destination_df.selectExpr("*", *field_exprs), run_day
            )

        destination_rows = collect_bounded(
            routed_df.select("destination").distinct(), "destinations"
        )
        run_concurrently(
            spark, write_destination, [row.destination for row in destination_rows]
        )

    def read(self, run_day: date | None = None) -> DataFrame:
        def read_destination(destination: str) -> DataFrame:
            return (
                self._table(destination)
                .read(run_day)
                .withColumn("destination", lit(destination))
            )

        destinations = sorted({destination for _, _, destination in self._routes()})
        destination_dfs = run_concurrently(
            self.book.spark, read_destination, destinations
        )
        return union_or_empty(
            self.book.spark, destination_dfs, f"{ANOMALY_SCHEMA}, destination string"
        )

    def _table(self, destination: str) -> AnomalyTable:
        extra_schema = build_string_schema(self._carried(destination))
        return self.open_table(
            destination,
            f"{ANOMALY_SCHEMA}, {extra_schema}" if extra_schema else ANOMALY_SCHEMA,
        )

    def _carried(self, destination: str) -> list[str]:
        """Return the destination's extra columns. Fields that collide with built-in columns stay in the arrays only."""
        rulebook = self.book
        reserved_names = {*to_nullable_schema(ANOMALY_SCHEMA).names, "destination"}
        routed_rules = (
            rule
            for rule, product in rulebook.applications
            if rulebook.destination(rule, product) == destination
        )
        names = {
            name
            for rule in routed_rules
            for name in rulebook.carried_columns(rule.anomaly_class)
        }
        return sorted(name for name in names if name.lower() not in reserved_names)

    def _routes(self) -> list[tuple[str, str, str]]:
        return [
            (rule.code, product, self.book.destination(rule, product))
            for rule, product in self.book.applications
        ]


def expand_rule_fields(anomalies_df: DataFrame, rule: Rule) -> DataFrame:
    """Filter to one rule's anomalies and expand its key and context arrays into named columns."""
    key_columns = {
        name: get("key_values", position)
        for position, name in enumerate(rule.key_fields)
    }
    context_columns = {
        name: get("context_values", position)
        for position, name in enumerate(rule.context_fields)
    }
    return anomalies_df.where(col("anomaly_code") == rule.code).withColumns(
        {**key_columns, **context_columns}
    )


def get_review_sort_keys(order: str) -> list[Column | str]:
    """Return sort keys for ``newest`` (latest first) or ``actor`` (by actor, then latest first) order."""
    sort_keys_by_order = {
        "newest": [desc("ts"), "target_value"],
        "actor": ["target_value", desc("ts")],
    }
    return [*sort_keys_by_order[order], *RULE_KEY]
