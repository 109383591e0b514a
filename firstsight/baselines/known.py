"""Resolve the baseline for each product's recent keys: a monthly baseline table, or the month's raw events."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from firstsight.baselines.month_tables import MonthStore
from firstsight.clock import Period, filter_by_periods
from firstsight.functions.frames import create_local_df, union_by_name, union_or_empty
from firstsight.plans.rulebook import RuleBook, Source
from firstsight.plans.scans import build_rule_explode_expr
from firstsight.session import run_concurrently

log = logging.getLogger(__name__)

BASELINE_KEY = ["baseline_no", "anomaly_code", "key_values"]
KNOWN_KEY_SCHEMA = "baseline_no int, anomaly_code string, key_values array<string>"
ASSIGNMENT_SCHEMA = "anomaly_code string, product string, baseline_no int, baseline_from string, cold_start boolean"

# Maps a source to its baseline period, within which its rows count as known.
BaselinePeriodFn = Callable[[Source], Period]


@dataclass(frozen=True)
class Baseline:
    """The known keys of an anomaly class, and the products they apply to."""

    anomaly_class: str
    products: Sequence[str]
    origin: str
    rows: DataFrame
    is_empty: bool


@dataclass(frozen=True)
class Baselines:
    """The baselines for a single run."""

    book: RuleBook
    parts: Sequence[Baseline]

    @classmethod
    def resolve(
        cls,
        rulebook: RuleBook,
        now: datetime,
        period_fn: BaselinePeriodFn,
        month_store: MonthStore | None,
    ) -> "Baselines":
        """Resolve the baselines for every anomaly class.

        All products of a class share its monthly baseline table. If none is configured, each uses its own raw events.
        """

        def load_from_sources(anomaly_class: str, product: str | None) -> Baseline:
            keys_df = union_by_name(
                _read_raw_keys(
                    rulebook,
                    rulebook.sources_of(anomaly_class, product),
                    lambda source: [period_fn(source)],
                )
            )
            products = (
                rulebook.products_of(anomaly_class) if product is None else [product]
            )
            return Baseline(
                anomaly_class, products, "source", keys_df, keys_df.isEmpty()
            )

        def resolve_class(anomaly_class: str) -> list[Baseline]:
            if month_store is None or anomaly_class not in rulebook.month_tables:
                products = rulebook.products_of(anomaly_class)
                return run_concurrently(
                    rulebook.spark, partial(load_from_sources, anomaly_class), products
                )
            return [
                _load_monthly_baseline(
                    rulebook, anomaly_class, now, period_fn, month_store
                )
                or load_from_sources(anomaly_class, None)
            ]

        return cls(
            rulebook,
            [
                baseline
                for baselines in run_concurrently(
                    rulebook.spark, resolve_class, rulebook.classes
                )
                for baseline in baselines
            ],
        )

    def only(self, kind: str) -> "Baselines":
        return replace(self, book=self.book.only(kind))

    def keys(self) -> DataFrame:
        """Return the ``BASELINE_KEY`` columns for each baseline row and rule, without deduplicating."""
        dfs = (
            baseline.rows.selectExpr(
                f"{baseline_no} AS baseline_no",
                build_rule_explode_expr(rules, with_context=False),
            )
            for baseline_no, baseline in enumerate(self.parts)
            if not baseline.is_empty
            and (rules := self.book.rules_of(baseline.anomaly_class))
        )
        return union_or_empty(self.book.spark, dfs, KNOWN_KEY_SCHEMA)

    def assign(self, keyed_df: DataFrame) -> DataFrame:
        """Filter to the rulebook's rules and add ``baseline_no``, ``baseline_from`` and ``cold_start``.

        The broadcast side has one row per rule and product.
        """
        rows = [
            (rule.code, product, baseline_no, baseline.origin, baseline.is_empty)
            for baseline_no, baseline in enumerate(self.parts)
            for rule in self.book.rules_of(baseline.anomaly_class)
            for product in baseline.products
        ]
        assignments = create_local_df(self.book.spark, rows, ASSIGNMENT_SCHEMA)
        return keyed_df.join(broadcast(assignments), ["anomaly_code", "product"])


def _read_raw_keys(
    rulebook: RuleBook,
    sources: Sequence[Source],
    periods_fn: Callable[[Source], list[Period]],
) -> list[DataFrame]:
    return [
        filter_by_periods(source.feed.rows(rulebook.store), *periods).select(
            *rulebook.key_columns(source.anomaly_class)
        )
        for source in sources
        if (periods := periods_fn(source))
    ]


def _load_monthly_baseline(
    rulebook: RuleBook,
    anomaly_class: str,
    now: datetime,
    period_fn: BaselinePeriodFn,
    month_store: MonthStore,
) -> Baseline | None:
    """Load the latest build that does not extend past the baseline period, filling coverage gaps from raw events.

    Returns ``None`` if there is no usable build.
    """
    sources = rulebook.sources_of(anomaly_class)
    baseline_period = min(map(period_fn, sources), key=lambda period: period.end)
    build = month_store.newest_keys(
        rulebook, anomaly_class, min(now, Period.of_day(baseline_period.end.date()).end)
    )
    if build is None:
        log.warning(
            "no usable build of the month table of %s; reading its sources instead",
            anomaly_class,
        )
        return None
    stored_keys = build.known_in(baseline_period).select(
        *rulebook.key_columns(anomaly_class)
    )
    keys_df = union_by_name(
        [
            stored_keys,
            *_read_raw_keys(
                rulebook, sources, lambda source: build.missing_from(period_fn(source))
            ),
        ]
    )
    guaranteed_nonempty = (
        not build.is_empty and build.covers.start >= baseline_period.start
    )
    is_empty = not guaranteed_nonempty and keys_df.isEmpty()
    return Baseline(
        anomaly_class,
        rulebook.products_of(anomaly_class),
        "month_table",
        keys_df,
        is_empty,
    )
