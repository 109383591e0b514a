"""Boundary tests for the run clock's time periods."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from firstsight.clock import DEFAULT_CLOCK, TICK, filter_by_periods
from firstsight.functions.frames import create_local_df, union_by_name
from firstsight.functions.times import (
    timestamp_ntz_lit,
    month_earlier,
    subtract_months,
    with_time_index,
)
from tests.tables import at


def filter_times_in_period(spark, period, times, end_time=at("12:00")):
    df = create_local_df(
        spark,
        [(at(ts), end_time) for ts in times],
        "ts timestamp_ntz, end_time timestamp_ntz",
    )
    return sorted(row.ts for row in filter_by_periods(df, period).collect())


@pytest.mark.parametrize(
    ("period", "first", "last"),
    [
        (DEFAULT_CLOCK.baseline, "02-28 12:00", "00:00"),
        (DEFAULT_CLOCK.recent, "11:55", "12:00"),
        (DEFAULT_CLOCK.today, "00:00:00.000001", "12:00"),
        (DEFAULT_CLOCK.gap, "00:00:00.000001", "11:54:59.999999"),
        (DEFAULT_CLOCK.unread(at("03-29 08:00")), "03-29 08:00", "12:00"),
        (DEFAULT_CLOCK.unread(None), "11:55", "12:00"),
        (
            replace(DEFAULT_CLOCK, baseline_until="recent_window").baseline,
            "02-28 12:00",
            "11:55",
        ),
        (
            replace(DEFAULT_CLOCK, baseline_until="recent_window").recent,
            "11:55:00.000001",
            "12:00",
        ),
        (
            replace(DEFAULT_CLOCK, month_from="midnight").baseline,
            "02-28 00:00",
            "00:00",
        ),
    ],
)
def test_period_includes_bounds_and_excludes_times_outside_them(
    spark, period, first, last
):
    first, last = at(first), at(last)
    assert filter_times_in_period(
        spark, period, [first - TICK, first, last, last + TICK]
    ) == [first, last]


@pytest.mark.parametrize(
    ("end_time", "is_recent"),
    [(None, False), (at("03-30 12:00"), False), (at("03-30 12:00") + TICK, True)],
)
def test_late_rows_are_excluded_from_recent_period_but_included_in_baseline(
    spark, end_time, is_recent
):
    assert (
        bool(filter_times_in_period(spark, DEFAULT_CLOCK.recent, ["11:58"], end_time))
        == is_recent
    )
    assert filter_times_in_period(spark, DEFAULT_CLOCK.baseline, ["00:00"], end_time)


@pytest.mark.parametrize(
    ("day", "earlier"),
    [
        ("2024-03-31", "2024-02-29"),
        ("2025-03-29", "2025-02-28"),
        ("2025-01-15", "2024-12-15"),
    ],
)
def test_month_subtraction_clamps_to_end_of_shorter_month(spark, day, earlier):
    start, expected = (
        datetime.fromisoformat(f"{date_str} 07:30") for date_str in (day, earlier)
    )
    assert subtract_months(start) == expected
    assert (
        spark.range(1).select(month_earlier(timestamp_ntz_lit(start))).first()[0]
        == expected
    )


def test_period_filter_keeps_rows_without_time_index_after_union(spark):
    unindexed_df = create_local_df(
        spark, [(at("03-10 09:00"),), (at("01-10 09:00"),)], "ts timestamp_ntz"
    )
    assert (
        filter_by_periods(
            union_by_name([with_time_index(unindexed_df), unindexed_df]),
            DEFAULT_CLOCK.baseline,
        ).count()
        == 2
    )


def test_series_ends_at_current_run_time():
    clocks = DEFAULT_CLOCK.series(3, timedelta(hours=1))
    assert [clock.run_time for clock in clocks] == [
        at("10:00"),
        at("11:00"),
        at("12:00"),
    ]
