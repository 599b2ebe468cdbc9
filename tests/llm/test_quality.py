"""Tests for the compression-based quality classifier: calibration, held-out accuracy and edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from axlemart.llm.jobs import score_quality
from axlemart.llm.quality import fit_classifier, fit_calibration_curve
from tests.llm.support import documents, generate_words, add_conflicting_columns


def generate_low_quality_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words that simulate low-quality text."""
    return [f"{word.upper()}!!" for word in generate_words(seed, num_words)]


def test_calibration_curve_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    values = rng.normal(size=20_000) / 50
    labels = rng.random(len(values)) < 1 / (1 + np.exp(-(100 * values + 1)))
    assert fit_calibration_curve(
        values[:, None], labels, labels.mean()
    ) == pytest.approx((100, 1), rel=0.08)


def test_scores_full_text_and_handles_edge_cases(spark):
    rows = [(seed, generate_words(seed, 80), 1) for seed in range(30)]
    rows += [(30 + seed, generate_low_quality_words(seed, 80), 0) for seed in range(30)]
    rows += [
        (None, "no id", 1),
        (60, None, 1),
        (61, "", 0),
        (62, "unlabelled", None),
        (63, "odd", 7),
        *rows[:5],
    ]
    labelled = add_conflicting_columns(documents(spark, rows, "quality int"))
    classifier = fit_classifier(labelled, labelled)
    texts = [
        generate_words(99, 80),
        generate_low_quality_words(99, 80),
        generate_words(98, 2000) + generate_low_quality_words(98, 100_000),
        "",
        None,
    ]
    scores = (
        documents(spark, list(enumerate(texts)))
        .select(classifier.score("text"))
        .collect()
    )
    good_score, bad_score, good_prefix_score, *empty_scores = [row[0] for row in scores]
    assert (
        good_score > 0.8
        and bad_score < 0.2
        and good_prefix_score < 0.2
        and empty_scores == [0.0, 0.0]
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([1, 1, 1], 0.8)])
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, labels, expected):
    labelled = documents(
        spark,
        [(seed, generate_words(seed, 9), label) for seed, label in enumerate(labels)],
        "quality int",
    )
    score_col = fit_classifier(labelled, labelled).score("text")
    assert documents(spark, [(1, "any text")]).select(score_col).first()[
        0
    ] == pytest.approx(expected)
    assert documents(spark, []).select(score_col).collect() == []


def test_held_out_accuracy(spark, sample_data):
    labels = spark.read.parquet(str(sample_data / "sf0.1" / "labels.parquet"))
    rows = (
        score_quality(spark, str(sample_data / "sf0.1"))
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.95
        )
