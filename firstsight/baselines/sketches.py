"""Approximate baselines (Bloom filters and HyperLogLog sketches) that trade some accuracy for much less storage."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg, when

from firstsight.clock import DEFAULT_CLOCK, Period, RunClock, filter_by_periods
from firstsight.functions.frames import drop_null_rows
from firstsight.functions.keys import distinct_sketch
from firstsight.functions.times import event_day
from firstsight.operators.bloom import build_bloom_filter, filter_definitely_absent
from firstsight.scratch import make_scratch_path
from firstsight.sinks.tables import VersionedTable, write_and_reload
from firstsight.sources.feeds import MAIL, MAIL_PAIR


def approx_novelty_screen(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Store the baseline month's mail pairs as a Bloom filter and use it to find today's new pairs.

    Every returned pair is guaranteed to be new; about 0.1% of new pairs are missed due to Bloom filter false positives.
    """
    mail = MAIL.read(spark, data_dir)
    bloom_filter = build_bloom_filter(
        filter_by_periods(mail, clock.baseline), MAIL_PAIR
    )
    stored_filter = write_and_reload(
        bloom_filter, output or make_scratch_path(spark, "mail-filter")
    )
    today_pairs = (
        filter_by_periods(mail, clock.today)
        .groupBy(MAIL_PAIR)
        .agg(F.min("ts").alias("ts"))
    )
    return filter_definitely_absent(today_pairs, stored_filter, MAIL_PAIR)


def approx_actor_fanout(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Store daily HLL sketches of each sender's recipients, and estimate distinct counts for the past week and month.

    If ``day`` is given, as in a nightly run, only that day's events are read and only its partition is replaced.
    """
    yesterday = clock.day - timedelta(days=1)
    month = Period.of_days(clock.baseline.start.date(), yesterday)
    week = Period.of_days(clock.day - timedelta(weeks=1), yesterday)
    mail = filter_by_periods(
        drop_null_rows(MAIL.read(spark, data_dir), MAIL_PAIR),
        Period.of_day(day) if day else month,
    )
    sketches = mail.groupBy("sender_address", event_day()).agg(
        distinct_sketch("recipient_address").alias("recipients")
    )
    table = VersionedTable(
        spark,
        output or make_scratch_path(spark, "fanout-sketches"),
        sketches.schema,
        "event_day",
    )
    table.replace(sketches, [day] if day else [])

    def estimate_recipient_count(period: Period) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(period.holds_day(), col("recipients")))
        )

    stored_sketches = table.read().where(month.holds_day())
    return stored_sketches.groupBy("sender_address").agg(
        count("*").alias("active_days"),
        estimate_recipient_count(month).alias("month_recipients"),
        estimate_recipient_count(week).alias("week_recipients"),
    )
