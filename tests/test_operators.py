"""Test join, ranking and novelty operators against brute-force results on random rows with a hot key and a null key."""

import random
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql.functions import col, count_if, desc, lit, nullif

from firstsight.clock import TICK
from firstsight.functions.frames import create_local_df
from firstsight.functions.times import subtract_months
from firstsight.operators.bloom import (
    BROADCAST_BLOCK_LIMIT,
    build_bloom_filter,
    filter_definitely_absent,
    filter_possibly_present,
)
from firstsight.operators.daily import get_active_key_days, get_new_key_days
from firstsight.operators.joins import (
    BROADCAST_FILTER_LIMIT,
    BROADCAST_HASH_LIMIT,
    null_safe_join,
    prefilter_by_keys,
    with_match_flag,
)
from firstsight.operators.novelty import filter_unseen_keys
from firstsight.operators.ranking import with_global_row_number, with_group_row_number
from firstsight.operators.timejoins import (
    asof_join,
    count_preceding,
    join_adjacent_slots,
)
from tests.compare import sort_rows, collect_rows
from tests.tables import at

KEYS = ["hot", "hot", "hot", "a", "b", "", None]
TIMESTAMPED_SCHEMA = "key string, ts timestamp_ntz, id bigint"
START = at("03-09 01:30")


def generate_timestamped_rows(seed: int, count: int) -> list[tuple]:
    """Generate random rows at coarse time intervals, so many timestamps tie or fall exactly on a slot boundary."""
    rng = random.Random(seed)
    step = timedelta(seconds=150)
    return [
        (rng.choice(KEYS), START + step * rng.randrange(60), row_id)
        for row_id in range(count)
    ]


def test_joins_are_null_safe(spark):
    left_df = create_local_df(
        spark, [(None, "a"), ("a", None), ("", "a")], "x string, y string"
    )
    right_df = create_local_df(spark, [(None, "a")], "x string, y string")
    assert collect_rows(null_safe_join(left_df, right_df, ["x", "y"], "left_anti")) == [
        ("", "a"),
        ("a", None),
    ]
    assert collect_rows(
        with_match_flag(left_df, right_df, ["x", "y"], "found").where("found")
    ) == [(None, "a", True)]


@pytest.mark.parametrize(
    "candidate_count", [4, BROADCAST_HASH_LIMIT + 1, BROADCAST_FILTER_LIMIT + 1]
)
def test_filter_unseen_keys_matches_set_difference_for_each_broadcast_strategy(
    spark, candidate_count
):
    recent_df = create_local_df(
        spark, [(None, "a"), ("a", None), ("a", "b"), ("b", "a")], "x string, y string"
    )
    known_df = create_local_df(
        spark,
        [(None, "a"), ("a", "b"), ("a", "b"), ("a", ""), ("c", "c")],
        "x string, y string",
    )
    assert collect_rows(
        filter_unseen_keys(recent_df, known_df, ["x", "y"], candidate_count)
    ) == collect_rows(recent_df.subtract(known_df))


def test_prefilter_is_skipped_above_broadcast_limit(spark):
    df = spark.range(5)
    assert (
        prefilter_by_keys(df, spark.range(2), ["id"], BROADCAST_HASH_LIMIT).count() == 2
    )
    assert (
        prefilter_by_keys(df, spark.range(2), ["id"], BROADCAST_FILTER_LIMIT).count()
        == 2
    )
    assert (
        prefilter_by_keys(df, spark.range(2), ["id"], BROADCAST_FILTER_LIMIT + 1) is df
    )


def test_full_broadcast_filter_has_no_false_negatives_and_under_20_percent_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "firstsight.operators.bloom.BROADCAST_BLOCK_LIMIT",
        BROADCAST_BLOCK_LIMIT // 1000,
    )
    key_count = BROADCAST_FILTER_LIMIT // 1000
    filtered_df = filter_possibly_present(
        spark.range(2 * key_count), spark.range(key_count), ["id"], key_count
    )
    true_positives, false_positives = filtered_df.select(
        count_if(col("id") < key_count), count_if(col("id") >= key_count)
    ).first()
    assert true_positives == key_count
    assert false_positives < key_count / 5


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_match(spark, forward):
    left_rows = generate_timestamped_rows(1, 120) * 2
    right_rows = generate_timestamped_rows(2, 50)

    def find_nearest_id(key, ts):
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key and (row[1] >= ts if forward else row[1] <= ts)
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    joined_df = asof_join(
        create_local_df(spark, left_rows, TIMESTAMPED_SCHEMA),
        create_local_df(spark, right_rows, TIMESTAMPED_SCHEMA),
        ["key"],
        "found",
        forward,
    )
    assert collect_rows(joined_df, "id", "found.id") == sort_rows(
        (row_id, find_nearest_id(key, ts)) for key, ts, row_id in left_rows
    )


def test_count_preceding_includes_window_start_and_excludes_end(spark):
    left_rows = generate_timestamped_rows(3, 100)
    right_rows = generate_timestamped_rows(4, 200)
    window_length = timedelta(minutes=10)

    def summarize_preceding(key, ts):
        timestamps = [
            other_ts
            for other_key, other_ts, _ in right_rows
            if other_key == key and ts - window_length <= other_ts < ts
        ]
        return len(timestamps), min(timestamps, default=None)

    counts_df = count_preceding(
        create_local_df(spark, left_rows, TIMESTAMPED_SCHEMA),
        create_local_df(spark, right_rows, TIMESTAMPED_SCHEMA),
        ["key"],
        window_length,
        "n",
    )
    assert collect_rows(counts_df, "id", "n.*") == sort_rows(
        (row_id, *summarize_preceding(key, ts)) for key, ts, row_id in left_rows
    )


def test_join_adjacent_slots_matches_each_pair_in_window_once(spark):
    left_rows = generate_timestamped_rows(5, 60)
    right_rows = generate_timestamped_rows(6, 60)
    window_length = timedelta(minutes=30)
    left_df = create_local_df(spark, left_rows, TIMESTAMPED_SCHEMA).toDF(
        "key", "first_ts", "first_id"
    )
    pairs_df = join_adjacent_slots(
        left_df,
        create_local_df(spark, right_rows, TIMESTAMPED_SCHEMA),
        ["key"],
        "first_ts",
        "ts",
        window_length,
    )
    in_window_df = pairs_df.where(
        col("ts").between(col("first_ts"), col("first_ts") + lit(window_length))
    )
    expected = [
        (first_id, row_id)
        for key, ts, first_id in left_rows
        for other_key, other_ts, row_id in right_rows
        if key == other_key and ts <= other_ts <= ts + window_length
    ]
    assert collect_rows(in_window_df, "first_id", "id") == sort_rows(expected)


def test_row_numbers_are_consecutive_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = generate_timestamped_rows(7, 300)
    df = create_local_df(spark, rows, TIMESTAMPED_SCHEMA)
    sorted_rows = sorted(rows, key=lambda row: row[1:])

    numbered_df = with_global_row_number(df, ["ts", "id"], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [(row.number, row.id) for row in numbered_df.collect()] == [
        (n, row[2]) for n, row in enumerate(sorted_rows, 1)
    ]

    groups = (
        [row_id for other_key, _, row_id in sorted_rows if other_key == key]
        for key in set(KEYS)
    )
    expected = sort_rows(pair for ids in groups for pair in enumerate(ids, 1))
    assert (
        collect_rows(
            with_group_row_number(df, ["key"], ["ts", "id"], "number"), "number", "id"
        )
        == expected
    )


def test_global_row_number_truncates_shuffle_lineage_with_reliable_checkpoint(spark):
    numbered_df = with_global_row_number(
        spark.range(500).repartition(4), [desc("id")], "number"
    )
    lineage = numbered_df.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert "ShuffledRowRDD" not in lineage


def test_each_day_uses_its_own_trailing_month_baseline(spark):
    rng = random.Random(8)
    days = [
        "2023-12-31",
        "2024-01-01",
        "2024-01-29",
        "2024-01-30",
        "2024-01-31",
        "2024-02-01",
        "2024-02-28",
    ]
    days += [
        "2024-02-29",
        "2024-03-01",
        "2024-03-29",
        "2024-03-30",
        "2024-03-31",
        "2024-04-30",
        "2024-05-31",
    ]
    events = []
    for _ in range(400):
        ts = datetime.fromisoformat(rng.choice(days)) + rng.choice(
            [timedelta(0), TICK, timedelta(hours=23)]
        )
        events.append(
            (
                rng.choice([None, *map(str, range(70))]),
                ts,
                rng.choice([ts, ts - timedelta(1), None]),
            )
        )

    def build_expected_row(key, day):
        midnight = datetime.combine(day, time.min)
        is_known = any(
            other_key == key and subtract_months(midnight) <= ts <= midnight
            for other_key, ts, _ in events
        )
        return (
            key,
            day,
            is_known,
            any(
                (other_key, ts.date(), end_time) == (key, day, ts)
                for other_key, ts, end_time in events
            ),
        )

    expected = sort_rows({build_expected_row(key, ts.date()) for key, ts, _ in events})
    events_df = create_local_df(
        spark, events, "key string, ts timestamp_ntz, end_time timestamp_ntz"
    )
    columns = ["key", "event_day", "known", "timely"]
    assert collect_rows(get_active_key_days(events_df, ["key"]), *columns) == expected
    assert collect_rows(get_new_key_days(events_df, ["key"]), *columns) == [
        row for row in expected if not row[2]
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def create_keys_df(start, end):
        return spark.range(start, end).select(
            nullif("id", lit(0)).cast("string").alias("key")
        )

    bloom_filter = build_bloom_filter(create_keys_df(0, 20_000), ["key"])
    assert filter_definitely_absent(
        create_keys_df(0, 20_000), bloom_filter, ["key"]
    ).isEmpty()
    assert (
        filter_definitely_absent(
            create_keys_df(20_000, 40_000), bloom_filter, ["key"]
        ).count()
        > 19_900
    )
    assert (
        filter_definitely_absent(
            create_keys_df(0, 5),
            build_bloom_filter(create_keys_df(0, 0), ["key"]),
            ["key"],
        ).count()
        == 5
    )
