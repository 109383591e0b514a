"""Shared scans that read each source once for all rules of its anomaly class.

Every rule stores its key in the same ``key_values`` array column, so one aggregation covers the whole rule book.
Spark compares arrays element-wise with null-safe equality, which novelty detection requires.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, get

from firstsight.clock import Period, filter_by_periods
from firstsight.functions.frames import create_local_df, union_or_empty
from firstsight.functions.quoting import string_array_sql, text_literal
from firstsight.plans.rulebook import Rule, RuleBook, Source
from firstsight.session import run_concurrently

log = logging.getLogger(__name__)

SOURCE_KEY = ["anomaly_class", "product", "source_table"]
SOURCE_SCHEMA = (
    "anomaly_class string, product string, source_table string, database_name string"
)
RULE_SCOPE = ["anomaly_code", "product"]
RULE_KEY = [*RULE_SCOPE, "key_values"]
RULE_KEY_SCHEMA = "anomaly_code string, product string, key_values array<string>"
RULE_ROW_SCHEMA = (
    "record_id bigint, ts timestamp_ntz, end_time timestamp_ntz, "
    "anomaly_code string, key_values array<string>, context_values array<string>"
)
RULE_DETAIL_SCHEMA = (
    "anomaly_code string, anomaly_class string, anomaly string, key_fields array<string>, "
    "context_fields array<string>, threshold int, target_field string, target_position int"
)


def scan_sources(
    rulebook: RuleBook,
    sources: Sequence[Source],
    scan: Callable[[Source], DataFrame],
    schema: str,
) -> DataFrame:
    """Union ``scan(source)`` across sources, adding source metadata columns. Each scan must match ``schema``."""

    def scan_with_metadata(source: Source) -> DataFrame:
        metadata = zip(
            [*SOURCE_KEY, "database_name"], [*source.id, source.feed.database]
        )
        return scan(source).selectExpr(
            "*", *[f"{text_literal(value)} AS {name}" for name, value in metadata]
        )

    return union_or_empty(
        rulebook.spark,
        run_concurrently(rulebook.spark, scan_with_metadata, sources),
        f"{schema}, {SOURCE_SCHEMA}",
    )


def list_sources(rulebook: RuleBook) -> DataFrame:
    """Return one row per source, so reports can include sources with no events."""
    return create_local_df(
        rulebook.spark,
        [(*source.id, source.feed.database) for source in rulebook.sources],
        SOURCE_SCHEMA,
    )


def build_rule_explode_expr(rules: Sequence[Rule], with_context: bool = True) -> str:
    """Build SQL that explodes a row into one per rule, with ``anomaly_code``, ``key_values`` and optional context."""

    def build_rule_struct(rule: Rule) -> str:
        fields = [
            f"{text_literal(rule.code)} AS anomaly_code",
            f"{string_array_sql(rule.key_fields)} AS key_values",
        ]
        if with_context:
            fields.append(f"{string_array_sql(rule.context_fields)} AS context_values")
        return f"struct({', '.join(fields)})"

    return f"inline(array({', '.join(map(build_rule_struct, rules))}))"


def scan_rule_rows_by_source(
    rulebook: RuleBook, get_periods: Callable[[Source], Sequence[Period]]
) -> DataFrame:
    """Return one row per event and applicable rule, filtering each source to its own periods."""

    def scan(source: Source) -> DataFrame:
        events_df = filter_by_periods(
            source.feed.rows(rulebook.store), *get_periods(source)
        )
        return events_df.selectExpr(
            "record_id",
            "ts",
            "end_time",
            build_rule_explode_expr(rulebook.rules_of(source.anomaly_class)),
        )

    return scan_sources(rulebook, rulebook.watched_sources, scan, RULE_ROW_SCHEMA)


def scan_rule_rows(rulebook: RuleBook, *periods: Period) -> DataFrame:
    """Return ``RULE_KEY``, ``ts`` and ``end_time`` for each event in ``periods`` and each applicable rule."""
    return scan_rule_rows_by_source(
        rulebook.without_context(), lambda _: periods
    ).select(*RULE_KEY, "ts", "end_time")


def with_rule_details(keyed_df: DataFrame, rulebook: RuleBook) -> DataFrame:
    """Inner join rule attributes on ``anomaly_code`` and extract ``target_value`` from the key.

    Call this after aggregating to avoid shuffling these columns. The broadcast side has one row per rule.
    """
    rule_rows = [
        (
            rule.code,
            rule.anomaly_class,
            rule.name,
            rule.key_fields,
            rule.context_fields,
            rule.threshold,
            rule.target_field,
            rule.key_fields.index(rule.target_field),
        )
        for rule in rulebook.rules
    ]
    enriched_df = keyed_df.join(
        broadcast(create_local_df(rulebook.spark, rule_rows, RULE_DETAIL_SCHEMA)),
        "anomaly_code",
    )
    return enriched_df.withColumn(
        "target_value", get("key_values", "target_position")
    ).drop("target_position")


def drop_products_without_baseline(rulebook: RuleBook, baseline: Period) -> RuleBook:
    """Exclude products with no baseline rows, since all their keys would be flagged as new.

    Each existence check stops at the first matching row.
    """

    def has_baseline_rows(source: Source) -> bool:
        return not filter_by_periods(
            source.feed.rows(rulebook.store), baseline
        ).isEmpty()

    sources = rulebook.watched_sources
    baseline_flags = run_concurrently(rulebook.spark, has_baseline_rows, sources)
    baselined_products = {
        (source.anomaly_class, source.product)
        for source, has_rows in zip(sources, baseline_flags)
        if has_rows
    }
    for anomaly_class, product in {
        (source.anomaly_class, source.product) for source in sources
    } - baselined_products:
        log.info(
            "%s / %s has no baseline yet; its alerts are held back",
            anomaly_class,
            product,
        )
    return replace(
        rulebook,
        sources=[
            source
            for source in sources
            if (source.anomaly_class, source.product) in baselined_products
        ],
    )
