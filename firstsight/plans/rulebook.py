"""Rule book: validated rules with their sources and tables, bound to one event store.

Rules and configuration are needed to build Spark plans, so they are collected with a size limit. Events never are.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession

from firstsight.functions.frames import collect_bounded
from firstsight.plans.validation import LISTLIKE, RESERVED_COLUMNS, check_rules
from firstsight.session import run_concurrently, run_pair_concurrently
from firstsight.sources.configs import (
    MONTH,
    REALTIME,
    SHARED_PRODUCT,
    WRITE,
    parse_table_configs,
)
from firstsight.sources.feeds import Feed
from firstsight.sources.rules import DEFAULT_DELIMITER, parse_rules
from firstsight.sources.stores import EventStore, FolderStore, read_table

log = logging.getLogger(__name__)

UNROUTED = "unrouted"
ACCOUNT_FIELDS = ("target_user_name", "attacker_user_name", "sender_address")


class NoValidRulesError(ValueError):
    """Raised when no rule is valid, e.g. because source tables are missing or a configuration is malformed."""


@dataclass(frozen=True)
class Rule:
    """A detection rule on ``key_fields``. ``target_field`` is the actor; ``context_fields`` are passed through."""

    code: str
    anomaly_class: str
    name: str
    key_fields: Sequence[str]
    target_field: str
    context_fields: Sequence[str] = ()
    kind: str = LISTLIKE
    threshold: int | None = None
    destination: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> "Rule":
        return cls(
            code=row.anomaly_code,
            anomaly_class=row.anomaly_class,
            name=row.rule_name,
            key_fields=row.key_fields,
            target_field=row.target_field,
            context_fields=[
                name for name in row.req_fields if name not in row.key_fields
            ],
            kind=row.rule_kind,
            threshold=row.threshold,
            destination=(
                f"{row.write_database}.{row.write_table}"
                if row.write_database and row.write_table
                else None
            ),
        )

    @property
    def targets_an_account(self) -> bool:
        return self.target_field in ACCOUNT_FIELDS


@dataclass(frozen=True)
class Source:
    """An event feed for one product and anomaly class."""

    anomaly_class: str
    product: str
    feed: Feed

    @classmethod
    def from_row(cls, row: Row) -> "Source":
        conditions = {
            column: condition.allowed_values
            for column, condition in sorted(row.conditions.items())
        }
        return cls(
            row.anomaly_class,
            row.product,
            Feed(row.table_name, conditions, row.database_name),
        )

    @property
    def id(self) -> tuple[str, str, str]:
        return self.anomaly_class, self.product, self.feed.table

    @property
    def mark_key(self) -> tuple[str, str]:
        return self.feed.database, self.feed.table


@dataclass(frozen=True)
class RuleBook:
    store: EventStore
    sources: Sequence[Source]
    rules: Sequence[Rule] = ()
    month_tables: Mapping[str, str] = field(default_factory=dict)
    anomaly_tables: Mapping[tuple[str, str], str] = field(default_factory=dict)

    @classmethod
    def configured(cls, store: EventStore, configs_df: DataFrame) -> "RuleBook":
        """Build a rule book with no rules from table configs, skipping sources not available in the store."""
        sources, month_tables, anomaly_tables = [], {}, {}
        for row in collect_bounded(
            parse_table_configs(configs_df), "configured tables"
        ):
            qualified_name = f"{row.database_name}.{row.table_name}"
            if row.config_name == REALTIME and store.offers(
                row.table_name, row.database_name
            ):
                sources.append(Source.from_row(row))
            elif row.config_name == REALTIME:
                log.warning(
                    "%s is not an event table of this store; skipped", qualified_name
                )
            elif row.config_name == MONTH and row.product == SHARED_PRODUCT:
                month_tables.setdefault(row.anomaly_class, qualified_name)
            elif row.config_name == WRITE:
                anomaly_tables.setdefault(
                    (row.anomaly_class, row.product), qualified_name
                )
        return cls(store, sources, (), month_tables, anomaly_tables)

    @classmethod
    def of_one_rule(cls, store: EventStore, rule: Rule, feed: Feed) -> "RuleBook":
        """Build a rule book for one rule and feed without config files. The month table is named after the rule."""
        source = Source(rule.anomaly_class, feed.table, feed)
        return cls(
            store,
            [source],
            [rule],
            month_tables={rule.anomaly_class: f"{rule.code}_month"},
        )

    def check(
        self, rule_lines_df: DataFrame, delimiter: str = DEFAULT_DELIMITER
    ) -> DataFrame:
        """Parse and validate every line of a rule file, adding ``rule_kind`` and ``problem`` columns."""
        rules_df, columns = run_pair_concurrently(
            self.spark,
            lambda: parse_rules(rule_lines_df, delimiter),
            self._usable_columns,
        )
        return check_rules(rules_df, columns)

    def _usable_columns(self) -> dict[str, list[str]]:
        """Map each class to the string columns common to its sources, excluding names reserved by month tables."""

        def get_string_columns(source: Source) -> set[str]:
            events_df = self.store.table(source.feed.table, source.feed.database)
            return {
                name for name, dtype in events_df.dtypes if dtype == "string"
            } - RESERVED_COLUMNS

        common_columns: dict[str, set[str]] = {}
        for source, columns in zip(
            self.sources, run_concurrently(self.spark, get_string_columns, self.sources)
        ):
            common_columns[source.anomaly_class] = (
                common_columns.get(source.anomaly_class, columns) & columns
            )
        return {name: sorted(columns) for name, columns in common_columns.items()}

    def with_rule_file(
        self, rule_lines_df: DataFrame, delimiter: str = DEFAULT_DELIMITER
    ) -> "RuleBook":
        """Return a copy with the file's valid rules in line order. Invalid rules are logged and skipped."""
        lines = sorted(
            collect_bounded(self.check(rule_lines_df, delimiter), "rules"),
            key=lambda line: line.line_no,
        )
        for line in lines:
            if line.problem:
                log.info("rule line %d skipped: %s", line.line_no, line.problem)
        return replace(
            self, rules=[Rule.from_row(line) for line in lines if not line.problem]
        )

    def require_rules(self) -> "RuleBook":
        """Raise if there are no rules, since the run would be indistinguishable from one with no anomalies."""
        if not self.rules:
            raise NoValidRulesError(
                f"no rule is valid for the {len(self.sources)} sources found"
            )
        return self

    def where(self, predicate: Callable[[Rule], bool]) -> "RuleBook":
        return replace(self, rules=[rule for rule in self.rules if predicate(rule)])

    def only(self, kind: str) -> "RuleBook":
        return self.where(lambda rule: rule.kind == kind)

    def without_context(self) -> "RuleBook":
        """Return a copy with the context fields removed from every rule."""
        return replace(
            self, rules=[replace(rule, context_fields=()) for rule in self.rules]
        )

    def with_class_context(self) -> "RuleBook":
        """Return a copy with each rule's context expanded to cover every column used by its class's rules."""

        def expand_context(rule: Rule) -> Rule:
            context_fields = [
                name
                for name in self.carried_columns(rule.anomaly_class)
                if name not in rule.key_fields
            ]
            return replace(rule, context_fields=context_fields)

        return replace(self, rules=[expand_context(rule) for rule in self.rules])

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def classes(self) -> list[str]:
        """Anomaly classes with at least one rule."""
        return _deduplicate(rule.anomaly_class for rule in self.rules)

    @property
    def classes_with_month_table(self) -> list[str]:
        return [name for name in self.classes if name in self.month_tables]

    @property
    def watched_sources(self) -> list[Source]:
        """Sources with at least one applicable rule."""
        return [source for name in self.classes for source in self.sources_of(name)]

    @property
    def applications(self) -> list[tuple[Rule, str]]:
        """All applicable ``(rule, product)`` pairs."""
        return [
            (rule, product)
            for rule in self.rules
            for product in self.products_of(rule.anomaly_class)
        ]

    def rules_of(self, anomaly_class: str) -> list[Rule]:
        return [rule for rule in self.rules if rule.anomaly_class == anomaly_class]

    def sources_of(
        self, anomaly_class: str, product: str | None = None
    ) -> list[Source]:
        class_sources = [
            source for source in self.sources if source.anomaly_class == anomaly_class
        ]
        return [source for source in class_sources if product in (None, source.product)]

    def products_of(self, anomaly_class: str) -> list[str]:
        return _deduplicate(source.product for source in self.sources_of(anomaly_class))

    def key_columns(self, anomaly_class: str) -> list[str]:
        return sorted(
            {name for rule in self.rules_of(anomaly_class) for name in rule.key_fields}
        )

    def carried_columns(self, anomaly_class: str) -> list[str]:
        """Return the sorted key and context columns required for a shared scan of the class."""
        rules = self.rules_of(anomaly_class)
        return sorted(
            {
                name
                for rule in rules
                for name in (*rule.key_fields, *rule.context_fields)
            }
        )

    def destination(self, rule: Rule, product: str) -> str:
        """Return the product's anomaly table, falling back to the rule's destination and then ``UNROUTED``."""
        return (
            self.anomaly_tables.get((rule.anomaly_class, product))
            or rule.destination
            or UNROUTED
        )


def _deduplicate(names: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(names))


def load_sources(
    spark: SparkSession, data_dir: str, store: EventStore | None = None
) -> RuleBook:
    """Load a rule book with no rules from the ``source_configs`` table in ``data_dir``."""
    return RuleBook.configured(
        store or FolderStore(spark, data_dir),
        read_table(spark, data_dir, "source_configs"),
    )


def load_rulebook(
    spark: SparkSession, data_dir: str, store: EventStore | None = None
) -> RuleBook:
    """Load a rule book from the ``source_configs`` and ``rule_lines`` tables in ``data_dir``."""
    return load_sources(spark, data_dir, store).with_rule_file(
        read_table(spark, data_dir, "rule_lines")
    )
