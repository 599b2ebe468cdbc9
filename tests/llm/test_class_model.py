"""Tests for exchange clustering and class-based scoring against brute-force references."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from axlemart.llm import class_model
from axlemart.llm.class_model import fit_class_model
from axlemart.llm.exchange import find_best_class, class_log_likelihood
from axlemart.llm.jobs import score_perplexity
from tests.llm.support import documents, split_words, add_conflicting_columns


def count_class_pairs(sequence: list[int], classes: np.ndarray) -> np.ndarray:
    pair_counts = np.zeros((4, 4), np.int64)
    np.add.at(pair_counts, (classes[np.roll(sequence, 1)], classes[sequence]), 1)
    return pair_counts


@pytest.mark.parametrize("seed", range(20))
def test_find_best_class_maximizes_likelihood(seed):
    rng = np.random.default_rng(seed)
    sequence = [*rng.integers(0, 7, 80).tolist(), 0]
    classes = np.array([0, *rng.integers(1, 4, 6)])
    bigrams = list(pairwise([0, *sequence]))
    left_counts = np.bincount([classes[a] for a, b in bigrams if b == 3], minlength=4)
    right_counts = np.bincount([classes[b] for a, b in bigrams if a == 3], minlength=4)
    best_class = find_best_class(
        count_class_pairs(sequence, classes),
        classes[3],
        left_counts,
        right_counts,
        bigrams.count((3, 3)),
    )
    log_likelihoods = {
        candidate: class_log_likelihood(
            count_class_pairs(sequence, np.where(np.arange(7) == 3, candidate, classes))
        )
        for candidate in (1, 2, 3)
    }
    assert log_likelihoods[best_class] == pytest.approx(max(log_likelihoods.values()))


def test_scores_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(class_model, "CACHED_WORDS", 5)
    rng = random.Random(0)
    word_groups = (["The", "a"], ["cat", "dog", "Öl"], ["runs", "sleeps", "sits"])
    train_texts = [
        " ".join(rng.choice(group) for group in word_groups * 3) + f"\trare{n % 9}"
        for n in range(60)
    ] + [None]
    test_texts = [
        "the cat runs",
        "runs cat the",
        "unseen öl Öl\vRARE1 ",
        "",
        None,
        "the cat runs",
        "a dog sits " * 50_000,
    ]
    model = fit_class_model(
        documents(spark, list(enumerate(train_texts))), 6, 4, endings=3
    )
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(test_texts), (None, "")])
    )
    null_id_row, *rows = model.score(docs).orderBy("doc_id").collect()

    tokens = [token for text in train_texts for token in [*split_words(text), ""]]
    words = sorted(
        {*tokens, *(word for text in test_texts for word in split_words(text))}
    )
    suffix_classes = model.ending_classes[
        class_model._assign_suffix_groups(pa.array(words), 3)
    ].tolist()
    word_to_class = dict(zip(words, suffix_classes, strict=True))
    word_to_class.update(
        model.vocabulary.filter("times >= 10").select("word", "class").collect()
    )
    token_counts = Counter(tokens)
    transition_counts = Counter(
        pairwise(word_to_class[token] for token in ["", *tokens])
    )
    class_totals = Counter(
        word_to_class[token] for token in [*tokens, *token_counts]
    ) + Counter(model.ending_classes.tolist())
    outgoing_totals = {
        src: sum(transition_counts[src, dst] + 1 for dst in class_totals)
        for src in class_totals
    }
    for row, text in zip(rows, test_texts, strict=True):
        doc_tokens = [*split_words(text), ""]
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (len(tokens) + len(token_counts) + 1)
            )
            for token in doc_tokens
        )
        score = sum(
            math.log10((token_counts[token] + 1) / class_totals[word_to_class[token]])
            for token in doc_tokens
        )
        score += sum(
            math.log10((transition_counts[a, b] + 1) / outgoing_totals[a])
            for a, b in pairwise(map(word_to_class.get, ["", *doc_tokens]))
        )
        assert row[1:4] == (
            len(doc_tokens),
            sum(token in token_counts for token in doc_tokens),
            len(tokens),
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))
    assert rows[0].score > rows[1].score + 1 and null_id_row[1:] == rows[3][1:]


@pytest.mark.parametrize("cached_words", [100, class_model.CACHED_WORDS])
def test_all_frequent_words_are_clustered_by_context(spark, monkeypatch, cached_words):
    monkeypatch.setattr(class_model, "CACHED_WORDS", cached_words)
    # Synthetic words, all more frequent than "king" and "sing", which share a suffix but differ in context.
    filler = [f"the noun{n} verb{n} now" for n in range(8500)] * 11
    train_texts = filler + ["the king sing now"] * 10
    model = fit_class_model(
        spark.createDataFrame(pa.table({"text": train_texts})), classes=8, passes=4
    )
    scores_df = model.score(
        documents(spark, [(1, "the king sing now"), (2, "the sing king now")])
    ).orderBy("doc_id")
    original, swapped = scores_df.collect()
    assert original.score > swapped.score + 1


def test_batched_find_best_class_matches_per_symbol_calls():
    rng = np.random.default_rng(0)
    sequence = np.append(rng.integers(0, 40, 300), 0)
    classes = np.append(0, rng.integers(1, 4, 40))
    prev_symbols, (left_counts, right_counts) = np.roll(sequence, 1), np.zeros(
        (2, 41, 4), np.int64
    )
    np.add.at(left_counts, (sequence, classes[prev_symbols]), 1)
    np.add.at(right_counts, (prev_symbols, classes[sequence]), 1)
    self_transitions = np.bincount(sequence[prev_symbols == sequence], minlength=41)
    pair_counts = count_class_pairs(sequence, classes)
    columns = [
        column[1:] for column in (classes, left_counts, right_counts, self_transitions)
    ]
    assert find_best_class(pair_counts, *columns).tolist() == [
        find_best_class(pair_counts, *row) for row in zip(*columns, strict=True)
    ]


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    model = fit_class_model(documents(spark, []), passes=1)
    row = model.score(documents(spark, [(1, "two words")])).first()
    assert row[:5] == (1, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert model.score(documents(spark, [])).collect() == []


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_data
):
    held_out_df = score_perplexity(spark, str(sample_data / "sf0.01")).filter(
        "held_out"
    )
    assert (
        held_out_df.agg(
            F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
        ).first()[0]
        > 0.2
    )
