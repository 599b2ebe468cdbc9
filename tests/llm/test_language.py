"""Tests for language identification: exact code lengths, held-out accuracy and edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from axlemart.llm.jobs import identify_languages
from axlemart.llm.language import fit_identifier, filter_by_language
from axlemart.llm.tables import bounded_sample
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_words,
    add_conflicting_columns,
)

TRAINING_TEXTS = {
    "de": ["der hund läuft über die straße", "die katze schläft und der hund auch"],
    "en": ["the dog runs over the street", "the cat sleeps and so does the dog", "a"],
}


def brute_force_code_length(train_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits under byte-level PPM (prediction by partial matching) with exclusion."""
    context_counts = defaultdict(Counter)
    for train_text in train_texts:
        data = bytes(order) + train_text.encode()
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    bits, data = 0.0, bytes(order) + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := context_counts.get(data[pos - length : pos]):
                total = len(counts) + sum(
                    count for byte, count in counts.items() if byte not in excluded
                )
                bits += math.log2(total / counts.get(data[pos], len(counts)))
                if data[pos] in counts:
                    break
                excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(0, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return documents(
        spark, [*rows, *rows, (1, "unlabelled", None), (2, None, "xx")], "lang string"
    )


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_brute_force(labelled, order):
    texts = ["the dog sleeps", "", "d", "über 語 the katze", "zzz"]
    lengths = fit_identifier(labelled, order).code_lengths(pa.array(texts))
    for row, text in zip(lengths, texts, strict=True):
        assert row == pytest.approx(
            [
                brute_force_code_length(train_texts, text, order)
                for train_texts in TRAINING_TEXTS.values()
            ]
        )


def test_filter_uses_full_text_and_drops_unknown_languages(spark, labelled):
    mostly_german = (
        "the dog runs over the street " * 40_000
        + "der hund läuft über die straße " * 90_000
    )
    rows = [
        (1, "the cat runs", None),
        (1, "the cat runs", "xx"),
        (None, mostly_german, None),
    ]
    rows += [
        (2, None, "en"),
        (3, "", "en"),
        (4, "12 + 3", "en"),
        (5, "日本語の文章", "en"),
    ]
    docs = add_conflicting_columns(documents(spark, rows, "lang string"))
    identifier = fit_identifier(labelled)

    filtered_df = filter_by_language(docs, identifier)
    assert [(row.doc_id, row.lang) for row in filtered_df.collect()] == [
        (1, "en"),
        (1, "xx"),
        (None, "de"),
    ]
    assert_columns_preserved(filtered_df, docs)
    predictions = (
        docs.filter("doc_id IN (2, 3, 4)").select(identifier.guess("text")).collect()
    )
    assert {tuple(row[0]) for row in predictions} == {("und", 0.0, None)}


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")], "lang string")
    assert docs.select(fit_identifier(docs).guess("text")).first()[0][:2] == ("a", 0.5)
    untrained = fit_identifier(docs.limit(0))
    assert docs.select(untrained.guess("text")).first()[0][:2] == ("und", 0.0)
    assert filter_by_language(docs.limit(0), untrained).collect() == []


def test_bounded_sample_respects_limits_and_keeps_rare_label(spark):
    rows = [(0, generate_words(seed, 15), "common") for seed in range(400)] + [
        (0, "copied", "rare")
    ] * 300
    labelled = documents(spark, rows, "label string")
    label_counts_df = bounded_sample(labelled, 40, 10**6).groupBy("label").count()
    assert dict(label_counts_df.collect()) == {"common": 20, "rare": 1}
    total_bytes_df = (
        bounded_sample(labelled, 400, 4000)
        .filter("label = 'common'")
        .agg(F.sum(octet_length("text")))
    )
    assert 2000 <= total_bytes_df.first()[0] < 2200


def test_held_out_accuracy(spark, sample_data):
    ground_truth_df = spark.read.parquet(
        str(sample_data / "sf0.01" / "documents.parquet")
    )
    rows = (
        identify_languages(spark, str(sample_data / "sf0.01"))
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == ground_truth_df.count() and all(
        0 <= row.score <= 1 for row in rows
    )
    assert sum(held_out_correct) / len(held_out_correct) >= 0.99
