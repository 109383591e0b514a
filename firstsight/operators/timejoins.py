"""Temporal joins not built into Spark. Each buckets rows into time slots to spread hot keys across tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from firstsight.clock import TICK
from firstsight.functions.frames import union_by_name
from firstsight.functions.times import EPOCH, timestamp_ntz_lit, slot_number
from firstsight.operators.joins import null_safe_join

ASOF_SLOT = timedelta(minutes=5)


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add a struct ``output_col`` with the latest fact for each probe's key at or before its ``ts``, or null.

    With ``forward``, match the earliest fact at or after ``ts`` instead. Ties on ``ts`` are broken by the remaining
    columns in order: a backward join takes the largest values and a forward join the smallest.

    Probes and facts are sorted together within each time slot. A second, much smaller window over one row per slot
    propagates the nearest fact across slot boundaries. A probe is never paired with more than one fact.
    """
    nearest_agg, first_agg, sort_order = (
        (F.min, F.max, desc) if forward else (F.max, F.min, asc)
    )
    fact_struct = struct(
        "ts", *[name for name in facts.columns if name not in (*keys, "ts")]
    )
    is_probe = col("probe").isNotNull()
    timeline = union_by_name(
        [
            probes.select(*keys, "ts", struct(*probes.columns).alias("probe")),
            facts.groupBy(*keys, "ts").agg(nearest_agg(fact_struct).alias("fact")),
        ]
    ).withColumn("slot", slot_number(col("ts"), ASOF_SLOT))

    preceding_slots_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_facts = (
        timeline.groupBy(*keys, "slot")
        .agg(
            nearest_agg("fact").alias("fact"),
            first_agg(when(is_probe, col("ts"))).alias("ts"),
        )
        .withColumn("fact", nearest_agg("fact").over(preceding_slots_window))
        .dropna(subset=["ts", "fact"])
    )
    slot_window = Window.partitionBy(*keys, "slot").orderBy(sort_order("ts"))
    matched = union_by_name([timeline, boundary_facts]).withColumn(
        "nearest", nearest_agg("fact").over(slot_window)
    )
    return matched.where(is_probe).select("probe.*", col("nearest").alias(output_col))


def count_preceding(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    output_col: str,
) -> DataFrame:
    """Add a struct ``output_col`` to each distinct probe with ``count`` and ``first_ts`` of its key's preceding facts.

    Facts are counted over ``[ts - lookback, ts)``, which consists of the head of the probe's own slot and the
    tail of the previous slot. Both parts are running totals, with the tail in reverse order, so the work stays
    linear, whereas a range join would be quadratic in the size of a burst.
    """
    slot = slot_number(col("ts"), lookback)
    epoch_offset = col("ts") - timestamp_ntz_lit(EPOCH)

    def explode_head_and_tail(
        head_position: Column, tail_slot: Column, tail_position: Column
    ) -> Column:
        head = struct(
            lit("head").alias("half"),
            slot.alias("slot"),
            head_position.alias("position"),
        )
        tail = struct(
            lit("tail").alias("half"),
            tail_slot.alias("slot"),
            tail_position.alias("position"),
        )
        return inline(array(head, tail))

    timeline = union_by_name(
        [
            probes.select(
                *keys,
                struct(*probes.columns).alias("probe"),
                explode_head_and_tail(
                    epoch_offset - lit(TICK), slot - 1, lit(lookback) - epoch_offset
                ),
            ),
            facts.select(
                *keys,
                col("ts").alias("fact_ts"),
                explode_head_and_tail(epoch_offset, slot, -epoch_offset),
            ),
        ]
    )
    running_window = Window.partitionBy(*keys, "half", "slot").orderBy("position")
    partial_counts = timeline.select(
        "probe",
        count("fact_ts").over(running_window).alias("count"),
        F.min("fact_ts").over(running_window).alias("first_ts"),
    )
    total = struct(F.sum("count").alias("count"), F.min("first_ts").alias("first_ts"))
    return (
        partial_counts.where(col("probe").isNotNull())
        .groupBy("probe")
        .agg(total.alias(output_col))
        .select("probe.*", output_col)
    )


def join_adjacent_slots(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    earlier_ts_col: str,
    later_ts_col: str,
    slot_length: timedelta,
) -> DataFrame:
    """Join rows with equal keys where ``later_ts_col`` is in the same time slot as ``earlier_ts_col`` or the next one.

    The result includes every pair at most ``slot_length`` apart; the caller must filter on the exact bounds. Adding
    the slot to the join key limits each row's matches to nearby times instead of the key's entire history.
    """
    slot = slot_number(col(earlier_ts_col), slot_length)
    return null_safe_join(
        earlier.withColumn("shared_slot", explode(array(slot, slot + 1))),
        later.withColumn("shared_slot", slot_number(col(later_ts_col), slot_length)),
        [*keys, "shared_slot"],
    ).drop("shared_slot")
