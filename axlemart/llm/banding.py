"""Cluster texts by Jaccard similarity from their MinHash band keys, without enumerating all pairs per bucket.

Identical texts are deduplicated into one node. A bucket's hub is the member with the most collisions,
which among near-duplicates is the one closest to the original. A hub and the members of its buckets form
a star, so any two colliding nodes share a star. The first pass compares every member with its hub, which
merges most near-duplicates in linear time. The second pass compares members outside a star's largest
cluster with all other members, which resolves every remaining candidate pair. Comparisons are exact, run
in tiles of bounded size regardless of star size, and emit only edges that merge two clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from axlemart.llm.arrays import (
    ROW_BYTES,
    counts_to_offsets,
    rebatch_by_group,
    lists,
    mix64,
    compute_text_slices,
)
from axlemart.llm.words import TokenizedTexts
from axlemart.operators.graph import connected_components
from axlemart.operators.joins import lookup, sparse_lookup, with_group_totals
from axlemart.operators.tuning import one_task_each, get_shuffle_partitions
from axlemart.storage.scratch import materialize

# A tile compares two blocks of text. The block size is the average bytes per task, clamped to these limits.
MIN_BLOCK_BYTES = 64 << 10
MAX_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters that split a signature into ``bands`` bands of ``rows`` hashes each."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs with similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            bands = (
                math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                if threshold < 1
                else 1
            )
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.rows

    def keys(self, signatures: np.ndarray, non_empty: np.ndarray) -> pa.Array:
        """Return the band keys of each signature, or an empty list where ``non_empty`` is false."""
        salted_hashes = mix64(signatures[non_empty] + mix64(np.arange(self.hashes)))
        keys = salted_hashes.reshape(-1, self.rows).sum(axis=1).view(np.int64)
        return lists(keys, counts_to_offsets(non_empty * self.bands))


def cluster_by_similarity(
    sketches: DataFrame, texts: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return a materialized mapping from each ``digest`` to its cluster ID, ``class``.

    Clusters are the connected components over edges with a similarity of at least ``threshold``.
    ``sketches`` is a materialized table of ``digest``, ``bytes`` and ``bands``. ``texts`` provides the ``text``
    of each ``digest`` and is scanned once. Both may contain duplicate digests. Similarity is the Jaccard
    index of word shingles, weighted by their counts.
    """
    distinct_sketches = (
        sketches.select("digest", "bytes", "bands")
        .distinct()
        .sortWithinPartitions("digest")
    )
    nodes = materialize(
        distinct_sketches.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    candidates = _find_bucket_collisions(nodes)
    matched_texts = sparse_lookup(
        texts, candidates.select("digest", "node"), ["digest"], like=sketches
    )
    candidate_texts = materialize(
        matched_texts.select("node", "text").distinct(), "contested"
    )

    def find_edges(
        members: DataFrame, star_stats: DataFrame, probe_condition: str
    ) -> DataFrame:
        return _compare_within_tiles(
            _partition_into_tiles(members, star_stats, probe_condition).join(
                candidate_texts, "node"
            ),
            shingle_size,
            threshold,
        )

    stars = _build_star_edges(candidates)
    star_stats = stars.groupBy("hub").agg(
        count("*").alias("members"), F.sum("cost").alias("members_cost")
    )
    star_stats = materialize(
        star_stats.selectExpr("*", "1 AS askers", "1 AS askers_cost"), "star-loads"
    )
    components = connected_components(
        find_edges(stars.withColumn("class", col("node")), star_stats, "node = hub")
    )

    cluster_id = coalesce("component", "node").alias("class")
    spokes = (
        stars.filter("node != hub")
        .join(components, "node", "left")
        .select(*stars.columns, cluster_id)
    )
    unresolved_stars = _find_unresolved_stars(spokes)
    if not unresolved_stars.isEmpty():
        components = connected_components(
            components.union(find_edges(spokes, unresolved_stars, "class != largest"))
        )
    return materialize(
        nodes.join(components, "node", "left").select("digest", cluster_id), "classes"
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets`` with other nodes, along with their number of ``collisions``."""
    cost = (col("bytes").cast("long") + ROW_BYTES).alias("cost")
    members = nodes.select("node", "digest", cost, explode("bands").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    return materialize(
        sparse_lookup(members, shared_buckets, ["bucket"])
        .groupBy("node", "digest", "cost")
        .agg(
            F.sum("count").alias("collisions"), collect_list("bucket").alias("buckets")
        ),
        "colliding",
    )


def _build_star_edges(candidates: DataFrame) -> DataFrame:
    """Pair each bucket's ``hub`` with every ``node`` in that bucket, including the hub itself."""
    members = candidates.select(
        "node", "cost", "collisions", explode("buckets").alias("bucket")
    )
    with_hubs = with_group_totals(
        members, ["bucket"], F.max(struct("collisions", "node"))["node"].alias("hub")
    )
    return materialize(with_hubs.select("hub", "node", "cost").distinct(), "stars")


def _find_unresolved_stars(spokes: DataFrame) -> DataFrame:
    """Return size statistics for the stars that still span multiple clusters.

    Members outside the ``largest`` cluster are the probes (``askers``) of the second pass.
    """
    largest = F.max(struct("members", "cost", "class"))
    cluster_stats = spokes.groupBy("hub", "class").agg(
        count("*").alias("members"), F.sum("cost").alias("cost")
    )
    star_stats = cluster_stats.groupBy("hub").agg(
        largest["class"].alias("largest"),
        F.sum("members").alias("members"),
        F.sum("cost").alias("members_cost"),
        (F.sum("members") - largest["members"]).alias("askers"),
        (F.sum("cost") - largest["cost"]).alias("askers_cost"),
    )
    return materialize(star_stats.filter("askers > 0"), "star-loads")


def _partition_into_tiles(
    members: DataFrame, star_stats: DataFrame, probe_condition: str
) -> DataFrame:
    """Partition each star into a grid of tiles, with a row per probe block and a column per member block."""
    bytes_per_task = (
        star_stats.agg(F.sum("members_cost")).first()[0] or 0
    ) // get_shuffle_partitions(star_stats)
    block_bytes = min(max(bytes_per_task, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)
    column_tiles = "sequence(column, (height - 1) * width + column, width)"
    row_tiles = "sequence(row * width, (row + 1) * width - 1)"
    return (
        lookup(members, star_stats, ["hub"], "inner")
        .withColumn("height", least("askers", ceil(col("askers_cost") / block_bytes)))
        .withColumn("width", least("members", ceil(col("members_cost") / block_bytes)))
        .selectExpr(
            "*",
            "pmod(xxhash64(node), height) AS row",
            "pmod(xxhash64(node, hub), width) AS column",
        )
        .selectExpr(
            "*",
            f"explode(IF({probe_condition}, array_union({column_tiles}, {row_tiles}), {column_tiles})) AS tile",
        )
        .selectExpr(
            "hub",
            "tile",
            "node",
            "class",
            f"{probe_condition} AND tile DIV width = row AS asks",
        )
    )


def _compare_within_tiles(
    tiles: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Compare the texts within each tile and return the pairs of clusters to merge."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in rebatch_by_group(batches, ["hub", "tile"]):
            shingle_sets = [
                TokenizedTexts(batch["text"][text_slice])
                .shingles(shingle_size)
                .unrolled()
                for text_slice in compute_text_slices(batch["text"])
            ]
            elements = np.concatenate([chunk.values for chunk in shingle_sets])
            offsets = counts_to_offsets(
                np.concatenate([np.diff(chunk.bounds) for chunk in shingle_sets])
            )
            classes, is_probe = batch["class"].to_numpy(), batch["asks"].to_numpy(
                zero_copy_only=False
            )
            edges = [
                edge
                for start, stop in pairwise(tile_offsets)
                for edge in _find_spanning_edges(
                    elements,
                    offsets[start : stop + 1],
                    classes[start:stop],
                    is_probe[start:stop],
                    threshold,
                )
            ]
            yield pa.record_batch(
                [*np.array(edges, np.int64).reshape(-1, 2).T], ["a", "b"]
            )

    # Assign each star's tiles to tasks round-robin, since hash partitioning would cause skew.
    task_id = pmod(
        F.hash("hub") + col("tile"), lit(get_shuffle_partitions(tiles))
    ).cast("int")
    sorted_tiles = one_task_each(
        tiles.withColumn("task", task_id), "task"
    ).sortWithinPartitions("hub", "tile")
    return sorted_tiles.mapInArrow(compare_batches, "a bigint, b bigint")


def _find_spanning_edges(
    elements: np.ndarray,
    offsets: np.ndarray,
    classes: np.ndarray,
    is_probe: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Compare each probe set with every set outside its current cluster, and yield one edge per merge."""
    sizes = np.diff(offsets)
    labels = classes.copy()
    bitmaps = _build_parity_bitmaps(elements, offsets)
    for probe in np.flatnonzero(is_probe):
        probe_elements = elements[offsets[probe] : offsets[probe + 1]]
        max_diff = (sizes + sizes[probe]) * (1 - threshold) / (1 + threshold) + 1e-9
        diff_lower_bound = np.bitwise_count(bitmaps ^ bitmaps[probe]).sum(axis=1)
        for candidate in np.flatnonzero(
            (diff_lower_bound <= max_diff) & (labels != labels[probe])
        ):
            if labels[candidate] != labels[probe]:
                symmetric_diff = np.setxor1d(
                    probe_elements,
                    elements[offsets[candidate] : offsets[candidate + 1]],
                    assume_unique=True,
                )
                if len(symmetric_diff) <= max_diff[candidate]:
                    labels[labels == labels[candidate]] = labels[probe]
                    yield classes[probe], classes[candidate]


def _build_parity_bitmaps(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, in which each element toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    sizes = np.diff(offsets)
    tile_elements = elements[offsets[0] : offsets[-1]]
    width = 1 + len(tile_elements) // len(sizes) // 16
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    slots = np.repeat(np.arange(len(sizes)) * width, sizes) + (
        (tile_elements >> 32) * width >> 32
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, slots, np.uint64(1) << (tile_elements & 63))
    return bitmaps.reshape(-1, width)
