"""Graph reachability over paths of any length. Each iteration expands and materializes only the new frontier."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firstsight.functions.frames import union_by_name
from firstsight.functions.times import slot_number
from firstsight.operators.joins import null_safe_join
from firstsight.operators.timejoins import join_adjacent_slots
from firstsight.scratch import materialize


def transitive_closure(
    edges: DataFrame,
    scope_cols: Sequence[str] = (),
    first_links: DataFrame | None = None,
) -> DataFrame:
    """Return all reachable ``source``-``target`` pairs within each scope, with the shortest path length as ``depth``.

    If ``first_links`` is given, only paths that start with one of those edges are followed. ``edges`` must be
    distinct and is read in every iteration.
    """
    pair_key = [*scope_cols, "source", "target"]
    next_edges = edges.select(*scope_cols, col("source").alias("via"), "target")
    frontiers = [
        materialize(
            (edges if first_links is None else first_links).select(pair_key), "closure"
        )
    ]
    while not frontiers[-1].isEmpty():
        expanded = null_safe_join(
            frontiers[-1].withColumnRenamed("target", "via"),
            next_edges,
            [*scope_cols, "via"],
        )
        frontiers.append(
            materialize(
                null_safe_join(
                    expanded.select(pair_key).distinct(),
                    union_by_name(frontiers),
                    pair_key,
                    "left_anti",
                ),
                "closure",
            )
        )
    return union_by_name(
        frontier.withColumn("depth", lit(depth))
        for depth, frontier in enumerate(frontiers, start=1)
    )


def temporal_reachability(
    edges: DataFrame, scope_cols: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Traverse paths of ``source``-``target`` edges, each strictly after the previous one and within ``max_gap`` of it.

    Returns the minimum ``hops`` and earliest ``reached_at`` per scope, ``origin`` and ``node`` other than the origin.

    Paths are not enumerated. Arrivals at a node within one time slot of length ``max_gap`` allow a contiguous
    interval of departures, so it is enough to track the first and last arrival per origin, node and slot.
    """
    edges = materialize(
        edges.select(*scope_cols, "source", "target", "ts").distinct(), "hops"
    )
    departures = edges.withColumnRenamed("source", "node")
    state_key = [*scope_cols, "origin", "node", "slot"]

    def aggregate_arrivals(traversed: DataFrame) -> DataFrame:
        slot = slot_number(col("ts"), max_gap).alias("slot")
        arrivals = traversed.groupBy(
            *scope_cols, "origin", col("target").alias("node"), slot
        )
        return arrivals.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))

    frontiers = [
        materialize(
            aggregate_arrivals(edges.withColumnRenamed("source", "origin")), "reach"
        )
    ]
    while not frontiers[-1].isEmpty():
        traversed = join_adjacent_slots(
            frontiers[-1], departures, [*scope_cols, "node"], "first_ts", "ts", max_gap
        ).where(
            (col("ts") > col("first_ts")) & (col("ts") <= col("last_ts") + lit(max_gap))
        )
        visited = (
            union_by_name(frontiers)
            .groupBy(state_key)
            .agg(F.min("first_ts").alias("since"), F.max("last_ts").alias("until"))
        )
        next_frontier = null_safe_join(
            aggregate_arrivals(traversed), visited, state_key, "left"
        ).where("since IS NULL OR first_ts < since OR last_ts > until")
        frontiers.append(materialize(next_frontier.drop("since", "until"), "reach"))
    return (
        union_by_name(
            frontier.withColumn("hops", lit(depth))
            for depth, frontier in enumerate(frontiers, start=1)
        )
        .where(col("origin") != col("node"))
        .groupBy(*scope_cols, "origin", "node")
        .agg(F.min("hops").alias("hops"), F.min("first_ts").alias("reached_at"))
    )
