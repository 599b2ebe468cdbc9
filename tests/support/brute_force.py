"""Brute-force reference algorithms for small inputs."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def pairwise_distances_km(points: Sequence[tuple[float, float]]) -> np.ndarray:
    """Return the pairwise haversine distance matrix for (latitude, longitude) points."""
    lat, lon = np.radians(np.array(points, dtype=float).reshape(-1, 2)).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.minimum(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term, 1))
        )
    )


def brute_force_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, list]:
    """Map each node to the sorted list of nodes in its connected component, including itself."""
    components = {node: [node] for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger += smaller
            components.update(dict.fromkeys(smaller, larger))
    for component in {
        id(component): component for component in components.values()
    }.values():
        component.sort()
    return components
