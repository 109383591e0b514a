"""Tests that sketch-based jobs match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import count, count_distinct, struct

from firstsight.baselines.sketches import approx_actor_fanout, approx_novelty_screen
from firstsight.clock import DEFAULT_CLOCK
from firstsight.intake.lateness import approx_lag_quantiles
from firstsight.intake.profiles import ACTOR_COLUMNS, approx_heavy_actors
from firstsight.plans.rulebook import load_rulebook
from firstsight.plans.scans import RULE_SCOPE, scan_rule_rows, with_rule_details
from firstsight.sources.schemas import EVENT_TABLES
from firstsight.tuning.sizing import approx_rule_cardinality
from tests.compare import get_parquet_mtimes, collect_rows, fetch_sql_rows

BASELINE_PREDICATE = "ts BETWEEN '2025-02-28 12:00:00' AND '2025-03-31 00:00:00'"
TODAY_PREDICATE = "ts > '2025-03-31 00:00:00' AND ts <= '2025-03-31 12:00:00' AND end_time > '2025-03-30 12:00:00'"
MAIL_SOURCE_SQL = "mail_tracking WHERE event_id IN ('RECEIVED', 'SEND')"


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rule_cardinalities_are_within_five_percent(spark, data_dir):
    rulebook = load_rulebook(spark, data_dir)
    baseline_by_rule = with_rule_details(
        scan_rule_rows(rulebook, DEFAULT_CLOCK.baseline), rulebook
    ).groupBy(RULE_SCOPE)
    counts_df = baseline_by_rule.agg(
        count("*"), count_distinct("key_values"), count_distinct(struct("target_value"))
    )
    exact_counts = {row[:2]: row[2:] for row in collect_rows(counts_df)}
    estimates = collect_rows(approx_rule_cardinality(spark, data_dir))
    assert len(estimates) == len(rulebook.applications)
    for code, product, row_count, *distinct_counts in estimates:
        exact_row_count, *exact_distinct_counts = exact_counts.get(
            (code, product), (0, 0, 0)
        )
        assert row_count == exact_row_count
        assert distinct_counts == pytest.approx(exact_distinct_counts, rel=0.05)


def test_novelty_screen_reports_only_new_pairs_with_high_recall_and_bounded_storage(
    spark, data_dir, output
):
    pairs = fetch_sql_rows(
        f"""SELECT sender_address, recipient_address, min(ts) FILTER ({TODAY_PREDICATE}), bool_or({BASELINE_PREDICATE})
        FROM {MAIL_SOURCE_SQL} GROUP BY ALL""",
        data_dir,
    )
    new_pairs = {
        (sender, recipient, ts)
        for sender, recipient, ts, in_baseline in pairs
        if ts and not in_baseline
    }
    reported_pairs = set(
        collect_rows(approx_novelty_screen(spark, data_dir, output=output))
    )
    assert reported_pairs <= new_pairs
    assert len(reported_pairs) >= 0.98 * len(new_pairs) > 0
    assert (
        sum(file.stat().st_size for file in get_parquet_mtimes(output))
        <= 4 * sum(row[3] for row in pairs) + 16_000
    )


def test_fanout_is_estimated_from_daily_sketches(spark, data_dir):
    exact_rows = fetch_sql_rows(
        f"""SELECT sender_address, count(DISTINCT ts::DATE), count(DISTINCT recipient_address),
            count(DISTINCT recipient_address) FILTER (ts >= '2025-03-24')
        FROM {MAIL_SOURCE_SQL} AND ts::DATE BETWEEN '2025-02-28' AND '2025-03-30'
            AND sender_address IS NOT NULL AND recipient_address IS NOT NULL
        GROUP BY ALL""",
        data_dir,
    )
    for estimate, expected in zip(
        collect_rows(approx_actor_fanout(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    lags_by_table_day = {
        (table, day): sorted(lags)
        for table in EVENT_TABLES
        for day, lags in fetch_sql_rows(
            f"""SELECT ts::DATE, list(floor((epoch_us(ts) - epoch_us(end_time)) / 1e6))
            FROM {table} WHERE end_time IS NOT NULL GROUP BY ALL""",
            data_dir,
        )
    }
    for table, day, row_count, late_count, *quantiles in collect_rows(
        approx_lag_quantiles(spark, data_dir)
    ):
        lags = lags_by_table_day.pop((table, day))
        assert (row_count, late_count) == (len(lags), sum(lag >= 86400 for lag in lags))
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert (
                min(abs(rank - probability * row_count) for rank in ranks)
                <= 0.002 * row_count + 1
            )
    assert not lags_by_table_day


def test_reports_all_heavy_hitters_and_no_infrequent_actors(spark, data_dir):
    reported_rows = collect_rows(approx_heavy_actors(spark, data_dir))
    for column, tables in ACTOR_COLUMNS.items():
        for table in tables:
            exact_counts = dict(
                fetch_sql_rows(
                    f"SELECT {column}, count(*) FROM {table} GROUP BY ALL", data_dir
                )
            )
            exact_counts.pop(None, None)
            total = sum(exact_counts.values())
            heavy_hitters = {
                actor: (row_count, table_row_count)
                for name, actor, row_count, table_row_count in reported_rows
                if name == table
            }
            assert {
                actor
                for actor, row_count in exact_counts.items()
                if row_count >= 0.01 * total
            } <= heavy_hitters.keys()
            for actor, (row_count, table_row_count) in heavy_hitters.items():
                assert exact_counts[actor] >= 0.005 * total
                assert (row_count, table_row_count) == (
                    pytest.approx(exact_counts[actor], abs=0.005 * total),
                    total,
                )
