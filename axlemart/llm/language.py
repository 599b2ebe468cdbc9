"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984; Teahan 2000).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed,
after an escape from each longer one (method C, with exclusion). The model is static during scoring, so each
text's code length is independent of other texts. The language with the shortest code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from axlemart.functions.names import unused_name
from axlemart.llm.arrays import (
    SLICE_BYTES,
    rebatch_by_size,
    apply_text_udf,
    to_utf8_buffer,
)
from axlemart.llm.tables import bounded_sample, stored_steps
from axlemart.operators.tuning import repartition_small_scan

UNDETERMINED = "und"

# A byte and its context must fit in one signed 64-bit integer.
MAX_ORDER = 6

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def _iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of packed byte n-grams, along with the text offsets within each block.

    Each n-gram stores a byte in its low bits and the ``order`` preceding bytes above it. Texts are
    left-padded with zero bytes.
    """
    data, offsets = to_utf8_buffer(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    windows = np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,))
    for start in range(0, len(data), 2 * SLICE_BYTES):
        ngrams = windows[start : start + 2 * SLICE_BYTES] & (256 ** (order + 1) - 1)
        for context_length in range(order):
            positions = offsets + context_length - start
            ngrams[positions[(positions >= 0) & (positions < len(ngrams))]] &= (
                256 ** (context_length + 1) - 1
            )
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``keys``, returning an index and a found flag for each query."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


@dataclass(frozen=True)
class _ContextLevel:
    """Code lengths of the observed bytes and escapes for all contexts of one length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(
        self, max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
    ):
        self.levels: list[_ContextLevel] = []
        backoff_probs = np.full(256, 1 / 256)
        for length in range(order + 1):
            ngrams, inverse = np.unique(
                max_order_ngrams % 256 ** (length + 1), return_inverse=True
            )
            counts = np.bincount(inverse, max_order_counts)
            contexts, context_idx, num_distinct = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts) + num_distinct
            # Exclusion: an escape rules out the bytes seen in this context, so renormalize the shorter context.
            backoff_idx = (
                np.searchsorted(self.levels[-1].grams, ngrams % 256**length)
                if length
                else ngrams
            )
            remaining_mass = np.maximum(
                1 - np.bincount(context_idx, backoff_probs[backoff_idx]),
                np.finfo(float).tiny,
            )
            backoff_probs = counts / totals[context_idx]
            self.levels.append(
                _ContextLevel(
                    ngrams,
                    -np.log2(backoff_probs),
                    contexts,
                    np.log2(totals / num_distinct * remaining_mass),
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & (256 ** (length + 1) - 1)
            indices, ngram_found = _search_sorted_keys(level.grams, suffixes)
            bits[pending[ngram_found]] += level.gram_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            indices, context_found = _search_sorted_keys(
                level.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (row) under each language (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_byte_ngrams(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            # Sorted keys make the binary searches several times faster.
            distinct, rank = np.unique(distinct, return_inverse=True)
            nonempty = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                lengths[nonempty, column] += np.add.reduceat(
                    tree.bits(distinct)[rank][indices], offsets[nonempty]
                )
        return lengths

    def guess(self, text: Column | str) -> Column:
        """Predict the language as a struct of ``lang_pred``, posterior probability ``score`` and ``bits_per_byte``.

        Ties resolve to the first language by name. Text that is null or has no letters returns ``und`` with
        score 0 and null ``bits_per_byte``, as does all text if the model has no languages.
        """
        return apply_text_udf(self._guess, _PREDICTION_SCHEMA, text)

    def _guess(self, texts: pa.Array) -> pa.Array:
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        has_prediction = has_letters & bool(self.trees)
        min_bits = lengths.min(axis=1)
        labels = pa.array([*self.trees, UNDETERMINED])
        columns = {
            "lang_pred": labels.take(
                np.where(has_prediction, lengths.argmin(axis=1), len(self.trees))
            ),
            "score": pa.array(
                has_prediction / np.exp2(min_bits[:, None] - lengths).sum(axis=1)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(np.diff(to_utf8_buffer(texts)[1]), 1),
                mask=~has_prediction,
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def fit_identifier(
    labelled_docs: DataFrame,
    order: int = 4,
    max_rows: int = 20_000,
    max_bytes: int = 16 << 20,
) -> LanguageIdentifier:
    """Fit a model with contexts of up to ``order`` bytes on the ``text`` and non-null ``lang`` of ``labelled_docs``.

    Training uses a sample of distinct, untruncated texts, with the ``max_rows`` and ``max_bytes`` limits split
    evenly across languages. This bounds the model size: each level has at most one entry per sampled byte.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            for label in batch["label"].unique():
                for ngrams, _ in _iter_byte_ngrams(
                    batch["text"].filter(pc.equal(batch["label"], label)), order
                ):
                    distinct, freqs = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(distinct)),
                            "gram": distinct,
                            "times": freqs,
                        }
                    )

    with stored_steps(labelled_docs.sparkSession):
        texts = labelled_docs.select(col("lang").cast("string").alias("label"), "text")
        sample = repartition_small_scan(bounded_sample(texts, max_rows, max_bytes))
        partial_counts = sample.mapInArrow(
            count_ngrams, "label string, gram bigint, times bigint"
        )
        counts = (
            partial_counts.groupBy("label", "gram")
            .agg(F.sum("times").alias("times"))
            .toArrow()
        )
    trees = {}
    for lang in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["label"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["times"].to_numpy(), order
        )
    return LanguageIdentifier(trees, order)


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep documents in a language known to the model, filling null ``lang`` values with the prediction.

    Other columns are unchanged. A text is rejected if it has no letters, if the prediction has low
    confidence, or if even the best language cannot compress it, as happens with an unknown script.
    """
    prediction_col = unused_name("guess", docs)
    prediction = col(prediction_col)
    return (
        docs.withColumn(prediction_col, identifier.guess("text"))
        .filter(
            (prediction["score"] >= min_score)
            & (prediction["bits_per_byte"] <= max_bits_per_byte)
        )
        .withColumn("lang", coalesce("lang", prediction["lang_pred"]))
        .drop(prediction_col)
    )
