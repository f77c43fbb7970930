"""Test graph algorithms on deep chains and high-degree nodes."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.frames import make_df, rows
from tidetally.operators import graphs


def test_forest_roots_of_deep_chain_and_wide_star(spark):
    chain = [(node, node - 1) for node in range(1, 301)]
    star = [(node, 1000) for node in range(1001, 1200)]
    roots_df = graphs.find_forest_roots(
        make_df(spark, "node bigint, parent bigint", chain + star)
    )
    assert rows(roots_df) == [(n, 0, n) for n, _ in chain] + [
        (n, 1000, 1) for n, _ in star
    ]


def test_connected_components_of_random_chain_star_and_isolated_node(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [tuple(sorted(pair)) for pair in zip(chain, chain[1:])]
    edges += [(leaf, 199) for leaf in range(100, 199)]
    expected = (
        [(n, 0) for n in range(60)] + [(n, 100) for n in range(100, 200)] + [(500, 500)]
    )
    nodes_df = make_df(spark, "node bigint", [(node,) for node, _ in expected])
    components_df = graphs.connected_components(
        nodes_df, make_df(spark, "low bigint, high bigint", edges)
    )
    assert rows(components_df) == expected


def test_self_loops_and_duplicate_or_reversed_edges_do_not_affect_components(spark):
    edges_df = make_df(
        spark, "low bigint, high bigint", [(2, 1), (1, 2), (2, 3), (2, 3), (7, 7)]
    )
    assert rows(graphs.find_component_roots(edges_df)) == [(2, 1), (3, 1)]
    assert rows(graphs.find_component_roots(edges_df.limit(0))) == []


def test_hop_distances_use_shortest_path_through_groups(spark):
    groups = ["ab", "bc", "cd", "de", "aef", "xy"]
    members_df = make_df(
        spark, "group string, node string", [(g, node) for g in groups for node in g]
    )
    distances_df = graphs.compute_hop_distances(
        members_df, members_df.filter("node = 'a'")
    )
    assert dict(rows(distances_df)) == dict(a=0, b=1, e=1, f=1, c=2, d=2)
    assert (
        rows(
            graphs.compute_hop_distances(
                members_df, members_df.filter("node = 'absent'")
            )
        )
        == []
    )


def test_pagerank_with_sharded_hub_matches_power_iteration(spark):
    edges = [(0, leaf, leaf % 3 + 1) for leaf in range(1, 80)] + [
        (1, 2, 5),
        (90, 91, 1),
    ]
    directed_edges = edges + [(high, low, weight) for low, high, weight in edges]
    weighted_degree = Counter()
    for node, _, weight in directed_edges:
        weighted_degree[node] += weight
    expected = dict.fromkeys(weighted_degree, 1.0)
    for _ in range(7):
        prev_scores = expected
        expected = dict.fromkeys(weighted_degree, 0.15)
        for node, neighbour, weight in directed_edges:
            expected[neighbour] += (
                0.85 * prev_scores[node] * weight / weighted_degree[node]
            )

    edges_df = make_df(spark, "low bigint, high bigint, weight bigint", edges)
    result = rows(
        graphs.weighted_pagerank(
            edges_df, iterations=7, damping=0.85, min_shard_edges=1
        )
    )
    assert {node: degree for node, degree, _ in result} == weighted_degree
    assert {node: score for node, _, score in result} == pytest.approx(expected)
