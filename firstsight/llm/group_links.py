"""Link matching members within arbitrarily large groups without enumerating all pairs.

Each group is partitioned into tiles of bounded size. A tile emits one link per member: a spanning forest of its matches.
The group's most central member (the pivot) is replicated to every tile, so a group of near-duplicates is resolved in
one linear round. Only members not connected to the pivot are then compared across tiles.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from firstsight.llm.arrays import Groups
from firstsight.llm.batches import Columns, map_batches
from firstsight.llm.corpus import materialize_and_clean_shuffle
from firstsight.operators.components import connected_components
from firstsight.operators.joins import null_safe_join

TILE_BYTES = 2 << 20
# The first round replicates only the pivot, so its slices can be smaller by this factor at negligible cost.
FIRST_ROUND_DIVISOR = 16
# The second round replicates each member once per slice. A group that fits one slice is split into at most this many.
SPREAD = 4
LINKS_PER_TASK = 1_000_000

# Takes a tile's payloads and returns a vectorized predicate that compares one member with several others.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def find_links_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return links that produce the same connected components as all matching pairs within each group.

    ``members`` must have ``group``, ``doc_id``, ``centrality`` and ``bytes`` (the size of the document's ``payload``).
    """

    def count_slices(condition: Column, slice_bytes: float) -> Column:
        return least(
            ceil(F.sum(when(condition, col("bytes")).otherwise(0)) / slice_bytes),
            count_if(condition),
        )

    def count_second_round_slices(condition: Column) -> Column:
        return greatest(
            count_slices(condition, tile_bytes),
            least(count_slices(condition, tile_bytes / SPREAD), lit(SPREAD)),
        )

    def hash_to_slice(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), col(count_col))

    pivot_id = F.max(struct("centrality", "doc_id"))["doc_id"].alias("centre")
    first_round_slices = least(
        count_slices(lit(True), tile_bytes / FIRST_ROUND_DIVISOR), count("*") - 1
    )
    groups = members.groupBy("group").agg(first_round_slices.alias("slices"), pivot_id)
    is_pivot = col("doc_id") == col("centre")
    tile_ids = when(is_pivot, sequence(lit(0), col("slices") - 1)).otherwise(
        array(hash_to_slice("slices"))
    )
    assignments = null_safe_join(members, groups.where("slices > 0"), ["group"]).select(
        "group",
        "doc_id",
        "bytes",
        "slices",
        "centre",
        col("doc_id").alias("root"),
        explode(tile_ids).alias("tile"),
    )
    forests = materialize_and_clean_shuffle(
        _build_spanning_forests(assignments, payloads, matcher).where(
            "doc_id != root OR slices > 1"
        ),
        "forests",
    )

    split_members = forests.where((col("slices") > 1) & ~is_pivot)
    is_unresolved = col("root") != col("centre")
    if not split_members.where(is_unresolved).isEmpty():
        # Unresolved slices are numbered first and paired with every other slice. Two resolved slices need no comparison.
        slice_counts = count_second_round_slices(is_unresolved).alias(
            "loose"
        ), count_second_round_slices(~is_unresolved).alias("settled")
        groups = split_members.groupBy("group").agg(*slice_counts)
        num_slices = col("loose") + col("settled")
        slice_id = when(is_unresolved, hash_to_slice("loose")).otherwise(
            col("loose") + hash_to_slice("settled")
        )
        paired_slices = sequence(
            lit(0), when(is_unresolved, num_slices).otherwise(col("loose")) - 1
        )
        paired_slices = F.filter(
            paired_slices, lambda other: (other != slice_id) | (num_slices == 1)
        )
        tile_ids = transform(
            paired_slices,
            lambda other: least(slice_id, other) * num_slices
            + greatest(slice_id, other),
        )
        second_round_members = null_safe_join(
            split_members, groups.where("loose > 0"), ["group"]
        )
        assignments = second_round_members.select(
            *forests.columns, explode(tile_ids).alias("tile")
        )
        forests = forests.unionByName(
            _build_spanning_forests(assignments, payloads, matcher)
        )
    return forests.where("doc_id != root").selectExpr(
        "doc_id AS source", "root AS target"
    )


def find_components(links: DataFrame) -> DataFrame:
    """Run ``connected_components`` after contracting bounded batches of links into star graphs within each task."""
    links = materialize_and_clean_shuffle(links, "links")
    num_partitions = max(1, math.ceil(links.count() / LINKS_PER_TASK))
    return connected_components(
        map_batches(
            links.coalesce(num_partitions),
            _contract_links,
            "source bigint, target bigint",
        )
    )


def _build_spanning_forests(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Set each member's ``root`` to the first member of its connected component in the tile. The pivot sorts first."""
    output_cols = [name for name in assignments.columns if name != "tile"]
    member = struct(
        (col("doc_id") != col("centre")).alias("outer"), *output_cols, "payload"
    )
    with_payloads = null_safe_join(assignments, payloads, ["doc_id"]).repartition(
        "group", "tile"
    )
    tiles = with_payloads.groupBy("group", "tile").agg(
        sort_array(collect_list(member)).alias("members")
    )

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = batch["members"].flatten()
            labels = rows.field("root").to_numpy()
            payloads = rows.field("payload")
            root_indices, start = np.empty(len(rows), np.int64), 0
            for size in batch["members"].value_lengths().to_pylist():
                tile = slice(start, start + size)
                root_indices[tile] = start + find_component_roots(
                    labels[tile], matcher(payloads[tile].to_pylist())
                )
                start += size
            yield [
                (
                    rows.field("doc_id").take(root_indices)
                    if name == "root"
                    else rows.field(name)
                )
                for name in output_cols
            ]

    return map_batches(
        tiles.select("members"),
        assign_roots,
        assignments.select(*output_cols).schema.toNullable().toDDL(),
    )


def find_component_roots(
    labels: np.ndarray, matches: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each member's connected component. Members with equal ``labels`` are already connected.

    Each member is compared only with unvisited members, so duplicates of one text need one comparison each.
    """
    roots = np.arange(len(labels))
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            member = frontier.pop()
            is_connected = labels[unvisited] == labels[member]
            is_connected[~is_connected] = matches(member, unvisited[~is_connected])
            roots[unvisited[is_connected]] = root
            frontier.extend(unvisited[is_connected].tolist())
            unvisited = unvisited[~is_connected]
    return roots


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(links.shape[1] for links in buffer) >= LINKS_PER_TASK:
            yield _build_star_links(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_links(np.hstack(buffer))


def _build_star_links(links: np.ndarray) -> Columns:
    """Link each node to the smallest node in its connected component, considering only the given links."""
    nodes = Groups(links.ravel())
    sources, targets = nodes.inverse.reshape(2, -1)
    parents = np.arange(len(nodes))
    while not np.array_equal(
        source_roots := parents[sources], target_roots := parents[targets]
    ):
        np.minimum.at(
            parents,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return nodes.keys, nodes.keys[parents]
