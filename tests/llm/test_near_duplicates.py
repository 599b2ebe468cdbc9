"""Tests for DartMinHash and near-duplicate clustering against brute-force references."""

from __future__ import annotations

import numpy as np
import pytest

from axlemart.llm import banding
from axlemart.llm.arrays import counts_to_offsets, mix64
from axlemart.llm.banding import LshBanding, cluster_by_similarity
from axlemart.llm.darts import dart_minhash
from axlemart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from axlemart.llm.tables import text_digest
from axlemart.llm.words import Multisets
from axlemart.storage.scratch import materialize
from tests.llm.support import (
    assert_columns_preserved,
    brute_force_clusters,
    documents,
    replace_random_words,
    generate_words,
    add_conflicting_columns,
)


def make_bags(*weights: np.ndarray) -> Multisets:
    values = np.concatenate([mix64(np.flatnonzero(vector)) for vector in weights])
    positive_weights = [vector[vector > 0] for vector in weights]
    return Multisets(
        values,
        np.concatenate(positive_weights),
        counts_to_offsets([len(vector) for vector in positive_weights]),
    )


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1.0), (3, 1e-4), (40, 1.0), (40, 1e6), (20_000, 2.0)]
)
def test_dart_minhash_estimates_weighted_jaccard_similarity(elements, scale):
    weights_a, weights_b = np.random.default_rng(elements).random((2, elements)) * scale
    signatures = dart_minhash(make_bags(weights_a, weights_b), 4000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_signature_is_independent_of_other_rows_in_batch():
    weights = np.array([2.0, 0.0, 1.0])
    zero_weights = np.zeros(3)
    batch_signatures = dart_minhash(make_bags(np.ones(500), zero_weights, weights), 64)
    assert (
        batch_signatures[2] == dart_minhash(make_bags(weights), 64)[0]
    ).all() and batch_signatures[2].all()
    assert not batch_signatures[1].any()


def test_lsh_banding_is_tuned_to_target_recall():
    tuned = LshBanding.tuned(0.8, 0.999, 96)
    assert (
        tuned == LshBanding(18, 5)
        and 1 - (1 - 0.8**5) ** 18 >= 0.999 > 1 - (1 - 0.8**5) ** 17
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.tuned(0.1, 0.999, 8)


def test_clusters_match_brute_force_and_dedup_keeps_one_row_per_cluster(spark):
    base_words = generate_words(1, 120)
    long_words = generate_words(2, 150_000)
    short_words = generate_words(3, 13)
    texts = [
        base_words,
        base_words,
        *(replace_random_words(base_words, seed, seed % 6) for seed in range(40)),
    ]
    texts += [
        long_words,
        long_words[:140_000],
        long_words[:20_000] + generate_words(4, 20_000),
        short_words,
        short_words[:-1],
        short_words[:-3],
    ]
    texts += [
        "spam " * 100,
        "SPAM\t" * 90,
        "spam " * 50,
        "two words",
        "Two  words",
        "words two",
    ]
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts] + [
        "",
        None,
        " \n",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        (None, "without an id"),
        (0, "under a used id"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))

    clusters = group_near_duplicates(docs)
    expected = brute_force_clusters(texts)
    actual = [
        (row.doc_id, row.cluster_id, row.is_duplicate) for row in clusters.collect()
    ]
    expected_edge_cases = [(None, 0, True), (None, None, False), (0, 0, False)]
    assert sorted(actual, key=str) == sorted(
        [(a, b, a != b) for a, b in enumerate(expected)] + expected_edge_cases, key=str
    )

    deduplicated_df = drop_near_duplicates(docs, clusters)
    representatives = [
        (cluster_id, texts[cluster_id]) for cluster_id in set(expected)
    ] + rows[-2:]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted(representatives, key=str)
    assert_columns_preserved(deduplicated_df, docs)


def test_tiling_oversized_bucket_preserves_clusters(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(banding, "MAX_BLOCK_BYTES", 12_000)
    sliding_windows = [
        generate_words(5, 200)[start : start + 100] for start in range(0, 100, 8)
    ]
    variants = [
        replace_random_words(generate_words(6, 100), seed, 1) for seed in range(30)
    ]
    texts = [
        " ".join(words)
        for words in sliding_windows
        + variants
        + [generate_words(seed, 60) for seed in range(10, 30)]
    ]
    docs = documents(spark, list(enumerate(texts))).withColumn("digest", text_digest())
    sketches = materialize(
        docs.selectExpr("digest", "length(text) AS bytes", "array(7L) AS bands"),
        "sketches",
    )

    clusters = cluster_by_similarity(sketches, docs.drop("doc_id"), 5, 0.8)
    labels = [
        row["class"]
        for row in docs.join(clusters, "digest").orderBy("doc_id").collect()
    ]
    assert [labels.index(label) for label in labels] == brute_force_clusters(texts)


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert drop_near_duplicates(docs, group_near_duplicates(docs)).collect() == []
