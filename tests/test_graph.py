"""Tests for connected components against a brute-force set-union implementation."""

from __future__ import annotations

import random

from axlemart.operators.graph import connected_components
from axlemart.operators.sets import create_local_table
from tests.support.brute_force import brute_force_connected_components


def assert_components(spark, edges):
    labels = connected_components(
        create_local_table(spark, edges, "source bigint, target bigint")
    ).collect()
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    assert len(labels) == len(nodes)
    assert brute_force_connected_components(
        nodes, labels
    ) == brute_force_connected_components(nodes, [(a, b) for a, b in edges if a != b])
    assert len({component for _, component in labels}) == len(
        {group[0] for group in brute_force_connected_components(nodes, labels).values()}
    )


def test_small_graph_in_single_task(spark):
    assert_components(spark, [(1, 2), (2, 1), (2, 3), (4, 4), (-(2**63), 2**63 - 1)])


def test_no_edges(spark):
    assert_components(spark, [])


def test_chain_star_and_random_edges_across_multiple_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("axlemart.operators.graph.EDGES_PER_TASK", 40)
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, 1001 + leaf) for leaf in range(150)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    assert_components(spark, chain_edges + star_edges + random_edges)
