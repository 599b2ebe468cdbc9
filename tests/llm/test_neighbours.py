"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from axlemart.llm import neighbours
from axlemart.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
    l2_normalize,
)
from axlemart.llm.jobs import find_neighbours
from axlemart.llm.neighbours import PostingIndex, PruningParams
from axlemart.operators.sets import create_local_table
from tests.llm.support import add_conflicting_columns


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_local_table(spark, rows, "vec_id bigint, embedding array<float>")
    )


def brute_force_knn(vectors: dict, query_ids: list[int], k: int) -> dict:
    """Return each query's top-k cosine similarities, keyed by (query ID, rank, neighbour ID)."""
    arrays = {vec_id: np.array(vector, float) for vec_id, vector in vectors.items()}
    results = {}
    for query_id in query_ids:
        query = arrays[query_id]
        scores = {
            vec_id: query
            @ candidate
            / math.sqrt((query @ query) * (candidate @ candidate))
            for vec_id, candidate in arrays.items()
        }
        top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results |= {
            (query_id, rank, vec_id): scores[vec_id]
            for rank, vec_id in enumerate(top_k, 1)
        }
    return results


def test_posting_lists_are_balanced_on_skewed_data():
    points = np.random.default_rng(0).normal(size=(6000, 16))
    points[:2000] = points[0] + points[:2000] / 20
    sizes = np.bincount(
        find_nearest_centroids(
            l2_normalize(points), fit_balanced_centroids(l2_normalize(points), 30), 1
        )[0][:, 0]
    )
    assert sizes.max() < 2 * sizes.mean()


def test_graph_search_has_high_recall_and_reaches_all_centroids():
    centroids, queries = np.split(
        l2_normalize(np.random.default_rng(0).normal(size=(1050, 12))), [1000]
    )
    graph = CentroidGraph(centroids)
    expected = find_nearest_centroids(queries, centroids, 10)[0]
    assert (
        np.mean(
            [
                np.isin(nearest_ids, graph.search(query, 16)[0])
                for query, nearest_ids in zip(queries, expected)
            ]
        )
        > 0.98
    )
    assert len(graph.search(queries[0], 2000)[0]) == 1000


def test_tiled_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    points = np.random.default_rng(1).normal(size=(120, 6)).astype(np.float32)
    points[::3] = points[0]
    valid_vectors = dict(enumerate(points.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [None] + [1.0] * 5,
        [math.nan] * 6,
        [math.inf] + [1.0] * 5,
        [1.0, 2.0],
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            (4, valid_vectors[4]),
            (None, valid_vectors[1]),
            *enumerate(invalid_vectors, 200),
        ],
    )
    actual = (
        PostingIndex(vectors_df)
        .search(vectors_df.filter("vec_id % 2 = 0"), 5, PruningParams(99, math.inf))
        .collect()
    )
    assert {row[:3]: row.score for row in actual} == pytest.approx(
        brute_force_knn(valid_vectors, range(0, 120, 2), 5)
    )
    assert len(actual) == 300


@pytest.mark.parametrize("count", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = {vec_id: [1.0, float(vec_id**2)] for vec_id in range(count)}
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    index = PostingIndex(vectors_df)
    for pruning in (PruningParams(1, 1.0), index.tune(vectors_df, 5)):
        actual = {
            row[:3]: row.score for row in index.search(vectors_df, 5, pruning).collect()
        }
        assert actual == pytest.approx(brute_force_knn(vectors, list(vectors), 5))


def test_recall_on_sample_embeddings(spark, sample_data):
    vectors_df = spark.read.parquet(str(sample_data / "sf0.1" / "embeddings.parquet"))
    vectors = dict(vectors_df.select("vec_id", "embedding").collect())
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id in brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
        )
    }
    actual = [
        (row.query_id, row.vec_id)
        for row in find_neighbours(spark, str(sample_data / "sf0.1")).collect()
    ]
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
