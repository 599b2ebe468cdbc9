"""Tests that compare neighbour searches against a brute-force pairwise distance matrix."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from axlemart.operators.nearest import find_nearest_neighbours
from axlemart.operators.proximity import MAX_DIRECT_COMPARISONS, proximity_clusters
from axlemart.operators.sets import create_local_table
from tests.support.brute_force import (
    pairwise_distances_km,
    brute_force_connected_components,
)

DEGREES_PER_KM = 180 / math.pi / 6371


def generate_clustered_points(
    *cluster_specs: tuple[float, float, float, int]
) -> list[tuple[float, float]]:
    """Generate random points for each (latitude, longitude, spread in degrees, count) tuple."""
    rng = random.Random(0)
    return [
        (
            min(latitude + rng.uniform(-spread, spread), 90.0),
            (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for latitude, longitude, spread, count in cluster_specs
        for _ in range(count)
    ]


def create_points_df(spark, points):
    return create_local_table(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points)],
        "id bigint, latitude double, longitude double",
    )


def test_nearest_neighbours_match_brute_force_across_densities(spark, as_if_large):
    points = generate_clustered_points(
        (40, -90, 1e-7, 300),
        (40, -90, 0.01, 200),
        (40, -90, 5, 200),
        (0, 180, 1, 50),
        (90, 0, 1, 30),
        (3, 3, 0, 40),
        (-70, 60, 0, 1),
    )
    distances = pairwise_distances_km(points)
    np.fill_diagonal(distances, math.inf)
    neighbours = sorted(
        find_nearest_neighbours(create_points_df(spark, points)).collect()
    )
    assert [row.id for row in neighbours] == list(range(len(points)))
    min_distances = pytest.approx(distances.min(axis=1), rel=1e-9, abs=1e-11)
    assert [row.distance_km for row in neighbours] == min_distances
    assert [distances[row.id, row.nearest_id] for row in neighbours] == min_distances


@pytest.mark.parametrize("direct_comparisons", [MAX_DIRECT_COMPARISONS, 4])
def test_dense_clusters_merge_only_within_distance_threshold(
    spark, as_if_large, direct_comparisons
):
    step = DEGREES_PER_KM
    boundary_clusters = [
        (offset_km * step, 20, 0.004 * step, 90) for offset_km in (0, 1.004, 2.013)
    ]
    points = generate_clustered_points(
        *boundary_clusters,
        (50, 8, 12 * step, 400),
        (0, 180, 4 * step, 60),
        (90, 0, 2 * step, 20),
        (3, 3, 0, 80),
    )
    expected = brute_force_connected_components(
        range(len(points)), np.argwhere(pairwise_distances_km(points) <= 1).tolist()
    )
    assert expected[0] == list(range(180))

    clusters = {}
    for row in sorted(
        proximity_clusters(
            create_points_df(spark, points), 1, direct_comparisons=direct_comparisons
        ).collect()
    ):
        clusters.setdefault(row.cluster, []).append(row.id)
    assert {
        point_id: members for members in clusters.values() for point_id in members
    } == expected
