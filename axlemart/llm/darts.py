"""DartMinHash (Christiani, 2020): MinHash signatures for weighted sets.

Each element's hash seeds random points ("darts") in the positive quadrant of the (weight, rank) plane.
A dart hits a set if its weight coordinate is below its element's weight. Each dart maps to one signature
slot, which keeps the hit with the lowest rank. Two sets therefore match in a slot with probability equal
to their weighted Jaccard similarity. Only the lowest-ranked darts are generated, so the cost is roughly
the number of elements plus ``n_hashes * log(n_hashes)``, rather than their product.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np

from axlemart.llm.arrays import expand_group_indices, mix64
from axlemart.llm.words import Multisets

# Inverse CDF table for Poisson(1): maps 16 random bits to the number of darts in a unit-area cell.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.int8)


def dart_minhash(multisets: Multisets, n_hashes: int) -> np.ndarray:
    """Return one signature of ``n_hashes`` hashes per multiset.

    Weights may be any positive numbers. An empty multiset gets an all-zero signature.
    """
    n_sets = len(multisets.bounds) - 1
    set_ids = np.repeat(np.arange(n_sets), np.diff(multisets.bounds))
    total_weights = np.bincount(set_ids, multisets.weights, n_sets)
    signatures = np.zeros(n_sets * n_hashes, np.uint64)
    min_ranks = np.full(n_sets * n_hashes, np.inf)
    pending = total_weights > 0
    expected_hits = n_hashes * (math.log(n_hashes) + 2)
    while pending.any():
        pending_idx = np.flatnonzero(pending[set_ids])
        pending_set_ids = set_ids[pending_idx]
        for element_idx, ranks, dart_hashes in _hits(
            multisets.values[pending_idx],
            multisets.weights[pending_idx],
            expected_hits / total_weights[pending_set_ids],
        ):
            slots = pending_set_ids[element_idx] * n_hashes + (
                (dart_hashes >> 32) * n_hashes >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            is_min_rank = ranks == min_ranks[slots]
            signatures[slots[is_min_rank]] = dart_hashes[is_min_rank]
        pending &= np.isinf(min_ranks).reshape(n_sets, n_hashes).any(axis=1)
        expected_hits *= 2
    return signatures.reshape(n_sets, n_hashes)


def _iter_dyadic_levels(
    extents: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level with the ``indices`` whose extent overlaps ``(2**level - 1, 2**(level + 1) - 1]``."""
    for level in itertools.count():
        indices = indices[extents[indices] > 2**level - 1]
        if not len(indices):
            return
        yield level, indices


def _hits(
    values: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each region, yield the element index, rank and hash of every dart below its weight and rank limits.

    Regions double in size along both axes, and each is a grid of unit-area cells.
    """
    for weight_level, eligible_idx in _iter_dyadic_levels(
        weights, np.arange(len(values))
    ):
        for rank_level, element_idx in _iter_dyadic_levels(max_ranks, eligible_idx):
            cell_width = 2.0 ** (weight_level - rank_level)
            min_rank = 2**rank_level - 1
            column_limits = np.minimum(
                (weights[element_idx] - (2**weight_level - 1)) / cell_width,
                2**rank_level,
            )
            row_limits = np.minimum(
                (max_ranks[element_idx] - min_rank) * cell_width, 2**weight_level
            )
            row_counts = np.ceil(row_limits).astype(np.int64)
            member_idx, ordinals = expand_group_indices(
                np.ceil(column_limits).astype(np.int64) * row_counts
            )
            column_idx, row_idx = np.divmod(ordinals, row_counts[member_idx])
            region_hashes = mix64(
                values[element_idx], seed=weight_level << 8 | rank_level
            )
            cell_hashes = mix64(
                region_hashes[member_idx]
                + (column_idx << weight_level | row_idx).view(np.uint64)
            )
            cell_idx, ordinals = expand_group_indices(
                _POISSON_DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
            )
            darts = mix64(cell_hashes[cell_idx] + ordinals.view(np.uint64))
            member_idx = member_idx[cell_idx]
            x = column_idx[cell_idx] + (darts >> 32) / 2**32
            y = row_idx[cell_idx] + (darts & 0xFFFFFFFF) / 2**32
            hit_idx = np.flatnonzero(
                (x < column_limits[member_idx]) & (y < row_limits[member_idx])
            )
            yield element_idx[member_idx[hit_idx]], min_rank + y[
                hit_idx
            ] / cell_width, mix64(darts[hit_idx])
