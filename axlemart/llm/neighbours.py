"""Approximate cosine nearest neighbour search over balanced posting lists (SPANN; Chen et al. 2021).

Each vector is assigned to its nearest centroid, and boundary vectors are replicated to a few more. A query
traverses the centroid graph and probes the lists whose distance is within a given ratio of the nearest one's.
Postings and queries are cogrouped in tiles of bounded size, so that large or frequently probed lists do not
cause task skew.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from axlemart.llm.arrays import counts_to_offsets, lists
from axlemart.llm.centroids import (
    BLOCK_ROWS,
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
    l2_normalize,
)
from axlemart.llm.tables import draw_rows
from axlemart.storage.scratch import materialize

# Approximate maximum number of postings per tile. The same limit applies to queries.
TILE_ROWS = 4096

# Tolerance for floating-point rounding error when comparing cosines.
_DISTANCE_EPSILON = 1e-12

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PruningParams:
    """Limits probing to the ``beam`` nearest centroids, within ``ratio`` times the distance to the nearest one.

    ``recall`` is the recall measured against brute-force search during tuning.
    """

    beam: int
    ratio: float
    recall: float | None = None


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_embedding_matrix(rows: pa.RecordBatch | pa.Table, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["embedding"]), float).reshape(
        len(rows), dimension
    )


def _assign_posting_lists(
    vectors: DataFrame, assign_fn: Callable[[pa.RecordBatch], pa.Array], label: str
) -> DataFrame:
    """Add a ``lists`` column by applying ``assign_fn`` to each batch of vectors, and materialize the result."""

    def append_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("lists", assign_fn(batch))

    return materialize(
        vectors.mapInArrow(
            append_lists, f"{vectors.schema.toDDL()}, lists array<bigint>"
        ),
        label,
    )


def _find_top_k_matches(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, dimension: int, k: int
) -> pa.Table:
    """Return the ``k`` nearest rows for each query, excluding self-matches."""
    query_matrix = _to_embedding_matrix(queries, dimension)
    row_matrix = _to_embedding_matrix(rows, dimension)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    unit_vectors = l2_normalize(row_matrix)
    matches = {
        "query_id": [query_ids[:0]],
        "vec_id": [vec_ids[:0]],
        "score": [np.zeros(0)],
    }
    for start in range(0, len(query_matrix) if len(row_matrix) else 0, BLOCK_ROWS):
        similarities = (
            l2_normalize(query_matrix[start : start + BLOCK_ROWS]) @ unit_vectors.T
        )
        cutoff = max(len(row_matrix) - k - 1, 0)
        is_candidate = (
            similarities
            >= np.partition(similarities, cutoff, axis=1)[:, [cutoff]]
            - _DISTANCE_EPSILON
        )
        for query, query_id, mask in zip(
            query_matrix[start:], query_ids[start:], is_candidate, strict=False
        ):
            # Matrix product rounding depends on position. Rescore row by row so equal vectors get equal scores.
            candidate_idx = np.flatnonzero(mask & (vec_ids != query_id))
            candidates = row_matrix[candidate_idx]
            scores = (candidates * query).sum(axis=1) / (
                np.sqrt((candidates * candidates).sum(axis=1))
                * np.sqrt((query**2).sum())
            )
            top_k = np.lexsort([vec_ids[candidate_idx], -scores])[:k]
            matches["query_id"].append(np.full(len(top_k), query_id))
            matches["vec_id"].append(vec_ids[candidate_idx][top_k])
            matches["score"].append(scores[top_k])
    return pa.table({name: np.concatenate(chunks) for name, chunks in matches.items()})


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ranked matches per query, deduplicating vectors found in multiple lists."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


class PostingIndex:
    """Inverted index over the valid ``vec_id`` and ``embedding`` rows of a table.

    A vector is excluded if it is null or zero, has a null or non-finite component, has no id or does not have
    the most common dimension. Duplicate ids keep the lexicographically smallest vector.

    For n vectors, about sqrt(n) centroids, capped at ``max_lists``, are fitted on a sample of ``sample_rows``.
    Each vector is assigned to up to ``replicas`` lists within ``boundary_ratio`` of its nearest centroid's
    distance, skipping any centroid that is closer to an already selected centroid than to the vector.
    """

    def __init__(
        self,
        vectors: DataFrame,
        replicas: int = 4,
        boundary_ratio: float = 1.25,
        max_lists: int = 4096,
        sample_rows: int = 32_768,
    ):
        valid_vectors = materialize(_get_valid_vectors(vectors), "vectors")
        dimension_counts = valid_vectors.groupBy(
            size("embedding").alias("length")
        ).count()
        dimension, num_vectors = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.filter(size("embedding") == dimension)
        sample_table = draw_rows(valid_vectors, "vec_id", sample_rows).toArrow()
        sample = (
            l2_normalize(_to_embedding_matrix(sample_table, dimension))
            if num_vectors
            else np.ones((1, 1))
        )
        centroids = fit_balanced_centroids(
            sample, min(max_lists, math.isqrt(num_vectors) + 1)
        )

        def select_posting_lists(batch: pa.RecordBatch) -> pa.Array:
            nearest, distances = find_nearest_centroids(
                l2_normalize(_to_embedding_matrix(batch, dimension)),
                centroids,
                replicas,
            )
            selected = distances <= boundary_ratio * distances[:, :1]
            for i in range(1, nearest.shape[1]):
                for j in range(i):
                    centroid_distance = 1 - np.einsum(
                        "ij,ij->i", centroids[nearest[:, j]], centroids[nearest[:, i]]
                    )
                    selected[:, i] &= ~selected[:, j] | (
                        centroid_distance > distances[:, i] + _DISTANCE_EPSILON
                    )
            return lists(nearest[selected], counts_to_offsets(selected.sum(axis=1)))

        self.dimension = dimension
        self.graph = CentroidGraph(centroids)
        self.postings = _assign_posting_lists(
            valid_vectors, select_posting_lists, "postings"
        )
        self.list_sizes, self._home_sizes = self._count_by_list(self.postings)

    def _count_by_list(self, rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Count the rows assigned to each list, and those for which it is the primary (first) list."""
        grouped = rows.select(posexplode("lists").alias("place", "list")).groupBy(
            "list"
        )
        list_ids, *counts = (
            grouped.agg(count("*"), count_if(F.col("place") == 0)).toArrow().columns
        )
        return tuple(
            np.bincount(list_ids.to_numpy(), col.to_numpy(), len(self.graph.centroids))
            for col in counts
        )

    def _stored_queries(self, queries: DataFrame) -> DataFrame:
        return materialize(
            _get_valid_vectors(queries).filter(size("embedding") == self.dimension),
            "queries",
        )

    def tune(
        self, queries: DataFrame, k: int, recall: float = 0.96, sample_rows: int = 256
    ) -> PruningParams:
        """Find the most aggressive pruning that reaches ``recall`` against brute-force search on a query sample."""
        sample = draw_rows(
            self._stored_queries(queries), "vec_id", sample_rows
        ).toArrow()
        dimension = self.dimension

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k_matches(sample, batch, dimension, k).to_batches()

        ground_truth = _rank_matches(
            self.postings.drop("lists").mapInArrow(search_brute_force, _MATCH_SCHEMA), k
        )
        ground_truth = (
            self.postings.join(broadcast(ground_truth), "vec_id")
            .select("query_id", "lists")
            .collect()
        )
        query_vectors = dict(
            zip(
                sample["vec_id"].to_pylist(),
                l2_normalize(_to_embedding_matrix(sample, dimension)),
                strict=True,
            )
        )
        beam_width = 16
        while ground_truth:
            ratios = {}
            for query_id, query_vector in query_vectors.items():
                list_ids, distances = self.graph.search(query_vector, beam_width)
                ratios[query_id] = dict(
                    zip(
                        list_ids.tolist(),
                        _distance_ratios(distances).tolist(),
                        strict=True,
                    )
                )
            min_ratios = np.array(
                [
                    min(ratios[query].get(list_id, math.inf) for list_id in match_lists)
                    for query, match_lists in ground_truth
                ]
            )
            if np.isfinite(min_ratios).mean() >= (1 + recall) / 2:
                ratio = float(np.quantile(min_ratios, recall, method="inverted_cdf"))
                return PruningParams(
                    beam_width, ratio, float((min_ratios <= ratio).mean())
                )
            beam_width *= 2
        return PruningParams(beam_width, 1.0)

    def search(self, queries: DataFrame, k: int, pruning: PruningParams) -> DataFrame:
        """Find the ``k`` approximate nearest neighbours of each valid query.

        Returns ``query_id``, ``rank``, ``vec_id`` and the exact cosine similarity ``score``. Self-matches are
        excluded, and ties resolve to the smaller id. Regardless of pruning, enough lists are probed to return
        ``k`` results if the index has enough vectors.
        """
        graph = self.graph
        dimension = self.dimension
        primary_sizes = self._home_sizes

        def select_probe_lists(batch: pa.RecordBatch) -> pa.Array:
            probe_lists = []
            for query_vector in l2_normalize(_to_embedding_matrix(batch, dimension)):
                list_ids, distances = graph.search(query_vector, pruning.beam)
                cumulative_sizes = counts_to_offsets(primary_sizes[list_ids])
                selected = (
                    _distance_ratios(distances) <= pruning.ratio + _DISTANCE_EPSILON
                ) | (cumulative_sizes[:-1] <= k)
                probe_lists.append(
                    list_ids[selected]
                    if cumulative_sizes[-1] > k
                    else np.flatnonzero(primary_sizes)
                )
            return pa.array(probe_lists, pa.list_(pa.int64()))

        def search_tile(query_tile: pa.Table, posting_tile: pa.Table) -> pa.Table:
            return _find_top_k_matches(query_tile, posting_tile, dimension, k)

        probes = _assign_posting_lists(
            self._stored_queries(queries), select_probe_lists, "probes"
        )
        posting_splits = _tile_count(self.list_sizes)
        query_splits = _tile_count(self._count_by_list(probes)[0])
        query_tiles = _replicate_to_tiles(
            probes, "lane", query_splits, "shard", posting_splits
        ).groupBy("list", "shard", "lane")
        posting_tiles = _replicate_to_tiles(
            self.postings, "shard", posting_splits, "lane", query_splits
        ).groupBy("list", "shard", "lane")
        return _rank_matches(
            query_tiles.cogroup(posting_tiles).applyInArrow(search_tile, _MATCH_SCHEMA),
            k,
        )


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    return (distances + _DISTANCE_EPSILON) / (distances[0] + _DISTANCE_EPSILON)


def _tile_count(sizes: np.ndarray) -> Column:
    """Return the number of splits needed for each ``list``, at ``TILE_ROWS`` rows per split."""
    splits_json = json.dumps(np.ceil(sizes / TILE_ROWS).astype(int).tolist())
    return get(from_json(lit(splits_json), "array<bigint>"), F.col("list").cast("int"))


def _replicate_to_tiles(
    rows: DataFrame, own: str, own_splits: Column, other: str, other_splits: Column
) -> DataFrame:
    """Explode rows by list, add a hash salt in column ``own`` and replicate across all ``other`` salt values."""
    return (
        rows.select("vec_id", "embedding", explode("lists").alias("list"))
        .filter(other_splits > 0)
        .withColumn(own, pmod(xxhash64("vec_id"), own_splits))
        .withColumn(other, explode(sequence(lit(0).cast("long"), other_splits - 1)))
    )
