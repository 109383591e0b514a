"""Tests comparing graph operators with brute-force results on graphs with hubs, cycles and long paths."""

import math
import random
from datetime import timedelta
from itertools import pairwise, permutations

import pytest

from firstsight.functions.frames import create_local_df
from firstsight.graphs.memberships import find_affected_accounts
from firstsight.operators.communities import detect_communities
from firstsight.operators.components import connected_components
from firstsight.operators.distances import MAX_DISTANCE, compute_bounded_distances
from firstsight.operators.pagerank import pagerank
from firstsight.operators.reach import temporal_reachability, transitive_closure
from firstsight.scratch import materialize
from tests.compare import sort_rows, collect_rows
from tests.tables import at

LINK_SCHEMA = "source string, target string"


def generate_random_links(
    seed: int, num_nodes: int, num_samples: int
) -> list[tuple[str, str]]:
    """Return distinct random edges without self-loops, skewed toward low-numbered nodes."""
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(num_nodes)]
    weights = [1 / (2 + rank) for rank in range(num_nodes)]
    sampled_edges = {
        tuple(rng.choices(nodes, weights, k=2)) for _ in range(num_samples)
    }
    return sorted(edge for edge in sampled_edges if edge[0] != edge[1])


def compute_depths(start: str, edges: list[tuple[str, str]]) -> dict[str, int]:
    depths, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            target for source, target in edges if source in frontier
        } - depths.keys()
        depths.update(dict.fromkeys(frontier, depth))
    return depths


def test_components_are_labeled_by_smallest_node(spark):
    path = random.Random(1).sample([f"c{i:03d}" for i in range(40)], 40)
    edges = [*pairwise(path), *generate_random_links(2, 80, 50), ("alone", "alone")]
    undirected_edges = [*edges, *((target, source) for source, target in edges)]
    component_by_node = {
        node: min(compute_depths(node, undirected_edges))
        for node, _ in undirected_edges
    }
    expected = sort_rows(
        pair for pair in component_by_node.items() if pair[0] != pair[1]
    )
    assert (
        collect_rows(
            connected_components(create_local_df(spark, edges * 2, LINK_SCHEMA))
        )
        == expected
    )


def test_transitive_closure_returns_min_hops_and_terminates_on_cycles(spark):
    edges = [*generate_random_links(3, 12, 20), *pairwise("abcdea")]
    expected = {
        (source, *target_and_depth)
        for source, _ in edges
        for target_and_depth in compute_depths(source, edges).items()
    }
    assert collect_rows(
        transitive_closure(create_local_df(spark, edges, LINK_SCHEMA))
    ) == sort_rows(expected)


@pytest.mark.parametrize("hub_paths", [math.inf, 100, 0])
def test_distances_are_exact_for_any_hub_threshold(spark, hub_paths):
    edges = generate_random_links(4, 110, 260)
    nodes = [*sorted({node for edge in edges for node in edge})[::2], "stranger"]
    depths = {node: compute_depths(node, edges) for node in nodes}
    pairs = list(permutations(nodes, 2))
    exact_distances = (
        (source, target, depths[source].get(target, math.inf))
        for source, target in pairs
    )
    expected = sort_rows(
        (source, target, depth if depth <= MAX_DISTANCE else None)
        for source, target, depth in exact_distances
    )
    distances_df = compute_bounded_distances(
        create_local_df(spark, pairs, LINK_SCHEMA),
        create_local_df(spark, edges, LINK_SCHEMA),
        hub_paths,
    )
    assert collect_rows(distances_df) == expected
    assert {row[2] for row in expected} == {1, 2, 3, 4, None}


def test_intermediate_tables_stay_linear_in_edge_count_with_many_hubs(
    spark, monkeypatch
):
    edges = [(f"from{hub}-{n}", f"hub{hub}") for hub in range(500) for n in range(20)]
    edges += [(f"hub{hub}", f"to{hub}-{n}") for hub in range(500) for n in range(20)]
    pairs = [
        (f"from{hub}-{n}", f"to{hub - n % 2}-{n}")
        for hub in range(500)
        for n in range(20)
    ]
    row_counts = []

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        "firstsight.operators.distances.materialize", materialize_and_count
    )
    distances_df = compute_bounded_distances(
        *(
            materialize(create_local_df(spark, rows, LINK_SCHEMA))
            for rows in (pairs, edges)
        )
    )
    assert collect_rows(distances_df.groupBy("distance").count()) == [
        (2, 5000),
        (None, 5000),
    ]
    assert max(row_counts) <= 2 * len(edges)


def test_only_accounts_with_new_direct_or_inherited_membership_are_affected(spark):
    def make_edges_df(*rows):
        return create_local_df(
            spark, rows, f"{LINK_SCHEMA}, before boolean, now boolean"
        )

    group_edges_df = make_edges_df(
        ("team", "unit", True, True),
        ("unit", "vault", False, True),
        ("club", "hall", True, True),
    )
    account_edges_df = make_edges_df(
        ("inherits", "team", True, True),
        ("joined", "club", False, True),
        ("left", "team", True, False),
        ("elsewhere", "club", True, True),
    )
    assert collect_rows(find_affected_accounts(account_edges_df, group_edges_df)) == [
        ("inherits",),
        ("joined",),
    ]


def test_temporal_reachability_follows_only_time_ordered_paths(spark):
    rng = random.Random(5)
    max_gap = timedelta(hours=1)
    times = [at("06:00") + timedelta(minutes=20 * step) for step in range(15)]
    edges = [
        (rng.choice(["ann", None]), *rng.sample("abcdefghijk", 2), rng.choice(times))
        for _ in range(110)
    ]

    reachable, paths, hops = {}, set(edges), 1
    while paths:
        for *key, ts in paths:
            min_hops, earliest_ts = reachable.get(tuple(key), (hops, ts))
            reachable[tuple(key)] = min_hops, min(earliest_ts, ts)
        paths = {
            (actor, origin, target, next_ts)
            for actor, origin, node, ts in paths
            for edge_actor, source, target, next_ts in edges
            if (edge_actor, source) == (actor, node) and ts < next_ts <= ts + max_gap
        }
        hops += 1

    reachable_df = temporal_reachability(
        create_local_df(spark, edges, f"who string, {LINK_SCHEMA}, ts timestamp_ntz"),
        ["who"],
        max_gap,
    )
    assert collect_rows(reachable_df) == sort_rows(
        (*key, *value) for key, value in reachable.items() if key[1] != key[2]
    )


def test_pagerank_redistributes_dangling_node_rank_to_all_nodes(spark):
    edges = [*generate_random_links(6, 15, 30), ("n000", "dead end")]
    iterations = 7
    nodes = {node for edge in edges for node in edge}
    out_neighbors = {
        node: [target for source, target in edges if source == node] or nodes
        for node in nodes
    }
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        ranks = {
            node: 0.15 / len(nodes)
            + 0.85
            * sum(
                ranks[source] / len(out_neighbors[source])
                for source in nodes
                if node in out_neighbors[source]
            )
            for node in nodes
        }
    assert dict(
        collect_rows(pagerank(create_local_df(spark, edges, LINK_SCHEMA), iterations))
    ) == pytest.approx(ranks, rel=1e-12)


def test_item_shared_by_all_members_does_not_merge_communities(spark):
    edges = [
        (f"{team}{member}", f"{team}-{item}", 1)
        for team in "abc"
        for member in range(5)
        for item in range(3)
    ]
    edges += [(member, "shared", 1) for member in {edge[0] for edge in edges}]
    communities_df = detect_communities(
        create_local_df(spark, edges, "member string, item string, weight int"),
        "member",
        "item",
    )
    team_communities = {
        (member[0], community) for member, community in communities_df.collect()
    }
    assert (
        len(team_communities)
        == len({community for _, community in team_communities})
        == 3
    )
