"""Exact shortest-path distances of up to four hops between given node pairs in a directed graph with hubs.

Expanding neighbourhoods through a hub would produce the cross product of its incoming and outgoing edges. To avoid
this, two kinds of path are searched separately and the shorter distance is used:

* Paths through a hub. Each hub is assigned one bit in a bitset of 64-bit words. A few passes over the edges label
  every node with the hubs it can reach, and be reached from, at each hop count.
* All other paths, using bidirectional search on the graph without hubs. Each pair is searched from its cheaper end,
  and only to a depth that could improve its distance. Four-hop paths are searched only if no shorter path exists.

Both directions are processed together: a row with ``outward`` set to false represents a reversed edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from firstsight.functions.frames import union_by_name
from firstsight.functions.keys import any_of
from firstsight.operators.joins import null_safe_join
from firstsight.operators.ranking import with_global_row_number
from firstsight.scratch import materialize

MAX_DISTANCE = 4
HUBS_PER_WORD = 64
DIRECTED_NODE_KEY = ["outward", "node"]
PAIR_KEY = ["source", "target"]


def compute_bounded_distances(
    pairs: DataFrame, edges: DataFrame, hub_threshold: float | None = None
) -> DataFrame:
    """Return the shortest ``distance`` for distinct ``source``-``target`` pairs, or null beyond ``MAX_DISTANCE``.

    A node is a hub if at least ``hub_threshold`` two-hop paths pass through it. The default is the break-even point at
    which one word of hubs saves more work than its pass over the edges costs. Both inputs should be materialized.
    """
    pairs = pairs.select(PAIR_KEY)
    adjacency = union_by_name(
        edges.select(
            lit(outward).alias("outward"),
            col(from_col).alias("node"),
            col(to_col).alias("next"),
        )
        for outward, from_col, to_col in (
            (True, "source", "target"),
            (False, "target", "source"),
        )
    )
    hubs = materialize(
        _find_hubs(
            adjacency,
            edges.count() / HUBS_PER_WORD if hub_threshold is None else hub_threshold,
        ),
        "hubs",
    )
    non_hub_adjacency = materialize(
        adjacency.join(hubs, "node", "left_anti").join(
            hubs.withColumnRenamed("node", "next"), "next", "left_anti"
        ),
        "steps",
    )

    def merge_distances(*dfs: DataFrame) -> DataFrame:
        return (
            union_by_name(dfs)
            .groupBy(PAIR_KEY)
            .agg(F.min("distance").alias("distance"), F.max("outward").alias("outward"))
        )

    labels = materialize(_build_hub_labels(adjacency, hubs), "labels")
    distances = merge_distances(
        _choose_search_direction(pairs, non_hub_adjacency),
        _compute_hub_distances(pairs, labels),
    )
    for max_hops in (MAX_DISTANCE - 1, MAX_DISTANCE):
        distances = materialize(distances, "pairs")
        distances = merge_distances(
            distances,
            _compute_non_hub_distances(distances, non_hub_adjacency, max_hops),
        )
    return distances.drop("outward")


def _find_hubs(adjacency: DataFrame, hub_threshold: float) -> DataFrame:
    """Return each hub with its ``word`` index and its ``bit`` mask within that word."""
    path_count = count_if("outward").cast("double") * count_if(~col("outward"))
    hubs = (
        adjacency.groupBy("node")
        .agg(path_count.alias("paths"))
        .where(col("paths") >= hub_threshold)
    )
    return with_global_row_number(hubs, ["node"], "number").selectExpr(
        "node",
        f"(number - 1) DIV {HUBS_PER_WORD} AS word",
        f"shiftleft(1L, int(number % {HUBS_PER_WORD})) AS bit",
    )


def _build_hub_labels(adjacency: DataFrame, hubs: DataFrame) -> DataFrame:
    """Build ``hubs_at[k]``, the bitmask of hubs k hops away, per direction, node and word with a reachable hub."""
    level_cols = [f"at_{k}" for k in range(MAX_DISTANCE + 1)]
    directions = explode(lit([True, False])).alias("outward")
    masks = seed_masks = hubs.select(
        directions, "node", "word", col("bit").alias(level_cols[0])
    )
    for k in range(1, MAX_DISTANCE + 1):
        neighbour_masks = masks.select(
            *DIRECTED_NODE_KEY, "word", *level_cols[:k]
        ).toDF("outward", "next", "word", *level_cols[1 : k + 1])
        masks = (
            union_by_name(
                [
                    seed_masks,
                    null_safe_join(adjacency, neighbour_masks, ["outward", "next"]),
                ]
            )
            .groupBy(*DIRECTED_NODE_KEY, "word")
            .agg(
                *[
                    bit_or(level_col).alias(level_col)
                    for level_col in level_cols[: k + 1]
                ]
            )
        )
    return masks.select(*DIRECTED_NODE_KEY, "word", array(*level_cols).alias("hubs_at"))


def _compute_hub_distances(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the shortest ``distance`` through a hub for each pair and bitset word."""
    source_labels = labels.where("outward").selectExpr(
        "node AS source", "word", "hubs_at AS source_hubs"
    )
    target_labels = labels.where("NOT outward").selectExpr(
        "node AS target", "word", "hubs_at AS target_hubs"
    )

    def has_common_hub(distance: int):
        splits = range(distance + 1)
        return any_of(
            col("source_hubs")[k].bitwiseAND(col("target_hubs")[distance - k]) != 0
            for k in splits
        )

    min_distance = coalesce(
        *[
            when(has_common_hub(distance), distance)
            for distance in range(1, MAX_DISTANCE + 1)
        ]
    )
    labelled_pairs = null_safe_join(
        null_safe_join(pairs, source_labels, ["source"]),
        target_labels,
        ["target", "word"],
    )
    return labelled_pairs.select(*PAIR_KEY, min_distance.alias("distance"))


def _choose_search_direction(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Set ``outward`` to whether a two-hop expansion costs no more from the source than from the target.

    It is null if the source has no outgoing edges or the target has no incoming edges.
    """
    degrees = adjacency.groupBy("outward", col("node").alias("next")).agg(
        count("*").alias("degree")
    )
    neighbour_degrees = null_safe_join(adjacency, degrees, ["outward", "next"], "left")
    costs = neighbour_degrees.groupBy(DIRECTED_NODE_KEY).agg(
        F.sum(coalesce("degree", lit(0)) + 1).alias("cost")
    )
    for endpoint, outward in (("source", True), ("target", False)):
        endpoint_costs = costs.where(col("outward") == outward).select("node", "cost")
        pairs = null_safe_join(
            pairs, endpoint_costs.toDF(endpoint, f"{endpoint}_cost"), [endpoint], "left"
        )
    return pairs.select(
        *PAIR_KEY, (col("source_cost") <= col("target_cost")).alias("outward")
    )


def _compute_non_hub_distances(
    pairs: DataFrame, adjacency: DataFrame, max_hops: int
) -> DataFrame:
    """Run a bidirectional search of up to ``max_hops`` and return the ``distance`` per pair and meeting node."""
    outward = col("outward")
    is_last_round = max_hops == MAX_DISTANCE
    needs_search = (
        isnull("distance")
        if is_last_round
        else isnull("distance") | (col("distance") > 1)
    )
    searches = pairs.where(outward.isNotNull() & needs_search).select(
        *PAIR_KEY,
        "outward",
        when(outward, col("source")).otherwise(col("target")).alias("near"),
        when(outward, col("target")).otherwise(col("source")).alias("far"),
        coalesce(col("distance") - 2, lit(2)).alias("near_radius"),
        lit(max_hops - 2).alias("far_radius"),
    )
    centres = searches.select("outward", "near", "near_radius").union(
        searches.select(~outward, "far", "far_radius")
    )
    neighbourhoods = _expand_neighbourhoods(
        centres.toDF("outward", "centre", "radius"), adjacency
    )
    near_side = neighbourhoods.toDF("outward", "near", "meeting", "near_steps")
    far_side = neighbourhoods.withColumn("outward", ~outward).toDF(
        "outward", "far", "meeting", "far_steps"
    )
    search_levels = searches.withColumn(
        "near_steps", explode(sequence(lit(0), "near_radius"))
    )
    paths = null_safe_join(
        null_safe_join(search_levels, near_side, ["outward", "near", "near_steps"]),
        far_side,
        ["outward", "far", "meeting"],
    )
    return paths.select(
        *PAIR_KEY, (col("near_steps") + col("far_steps")).alias("distance")
    )


def _expand_neighbourhoods(centres: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return ``outward``, ``centre``, ``node`` and the minimum ``steps`` for nodes within each centre's radius."""
    max_radii = centres.groupBy("outward", "centre").agg(
        F.max("radius").alias("radius")
    )
    frontiers = [max_radii.withColumns({"node": col("centre"), "steps": lit(0)})]
    for radius in (1, 2):
        expanded = null_safe_join(
            frontiers[-1].where(col("radius") >= radius), adjacency, DIRECTED_NODE_KEY
        )
        frontiers.append(
            expanded.withColumns({"node": col("next"), "steps": lit(radius)}).drop(
                "next"
            )
        )
    neighbourhoods = (
        union_by_name(frontiers)
        .groupBy("outward", "centre", "node")
        .agg(F.min("steps").alias("steps"))
    )
    return materialize(neighbourhoods, "surroundings")
