"""Score text quality by how well two Zstandard dictionaries compress it.

One dictionary is trained on good texts and one on bad. The bytes saved by the good dictionary relative to the
bad one, per byte of text, are converted to a probability by Platt scaling (Platt 1999), fitted on labelled
texts held out from both dictionaries. The calibration also uses the overall compression ratio, since a lack
of savings is weak evidence for a short text but strong evidence for a highly repetitive one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from axlemart.llm.arrays import apply_text_udf
from axlemart.llm.tables import bounded_sample, draw_rows, stored_steps
from axlemart.operators.sets import union_all
from axlemart.operators.tuning import repartition_small_scan
from axlemart.storage.scratch import materialize

# A long text soon compresses against its own content. Chunking measures all of it against the trained dictionaries.
CHUNK_BYTES = 2048

COMPRESSION_LEVEL = 3

# Minimum ratio of training text size to dictionary size.
TEXT_TO_DICTIONARY_RATIO = 10

# Every third sampled text is held out for calibration. The rest are used to train the dictionaries.
CALIBRATION_EVERY = 3


def _split_into_chunks(text: bytes, size: int = CHUNK_BYTES) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(len(compress(chunk)) for chunk in _split_into_chunks(text))
            for text in texts
        ]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class QualityClassifier:
    """The two dictionaries and the calibration ``curve``: (savings weight, compressed size weight, intercept)."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return two features per text: the good dictionary's savings and compressed size, both per input byte."""
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        good_sizes = _compressed_sizes(raw, self.good)
        bad_sizes = _compressed_sizes(raw, self.bad)
        return np.column_stack([bad_sizes - good_sizes, good_sizes]) / np.array(
            [[len(text) or np.nan] for text in raw]
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good. Null and empty texts score 0."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            log_odds = self.measure(texts) @ self.curve[:-1] + self.curve[-1]
            return pa.array(_logistic(np.nan_to_num(log_odds, nan=-np.inf)))

        return apply_text_udf(predict_proba, "double", text)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    dictionary_bytes: int = 112 << 10,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
) -> QualityClassifier:
    """Train on the ``text`` of documents whose ``doc_id`` is labelled with ``quality`` 1 (good) or 0 (bad).

    Training uses a sample of whole, distinct texts limited by ``max_rows`` and ``max_bytes``, with half of each
    limit per class. Ids are sampled first, so the corpus is scanned once and never shuffled. The prior
    probability of a good text is estimated from all labels. With too few texts for calibration, every text
    scores the smoothed prior; with no labels, 0.5.

    Null ids, other quality values and empty texts are ignored. Duplicate labels count once, and a document
    with both labels counts towards both classes.
    """
    with stored_steps(docs.sparkSession):
        valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        valid_labels = materialize(
            valid_labels.selectExpr(
                "doc_id", "CAST(quality AS INT) AS label"
            ).distinct(),
            "marks",
        )
        label_counts = dict(valid_labels.groupBy("label").count().collect())
        sampled_ids = union_all(
            draw_rows(
                valid_labels.filter(col("label") == label), "doc_id", max_rows // 2
            )
            for label in (0, 1)
        )
        texts = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_ids), "doc_id")
            .select("label", "text")
        )
        sample = bounded_sample(materialize(texts, "drawn-texts"), max_rows, max_bytes)
        is_calibration = col("draw") % CALIBRATION_EVERY == 0
        uncalibrated = _build_dictionaries(
            sample.filter(~is_calibration), dictionary_bytes
        )
        features_col = apply_text_udf(
            lambda batch: pa.array(uncalibrated.measure(batch).tolist()),
            "array<double>",
            "text",
        )
        rows = sorted(
            repartition_small_scan(sample)
            .filter(is_calibration)
            .select("label", features_col)
            .collect()
        )
    good_prior = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    is_good = np.array([label == 1 for label, _ in rows], bool)
    features = [vector for _, vector in rows]
    return replace(
        uncalibrated,
        curve=fit_calibration_curve(np.reshape(features, (-1, 2)), is_good, good_prior),
    )


def _build_dictionaries(sample: DataFrame, max_size: int) -> QualityClassifier:
    """Train two equally sized dictionaries, falling back to the raw text if there is too little to train on."""
    text_bytes = sample.groupBy("label").agg(F.sum(octet_length("text"))).collect()
    size = min(
        [max_size, *(total // TEXT_TO_DICTIONARY_RATIO for _, total in text_bytes)]
    )

    def build_dictionary(rows: pa.Table) -> pa.Table:
        content = b"".join(
            rows.sort_by("draw")["text"].cast(pa.large_binary()).to_pylist()
        )
        if size >= CHUNK_BYTES // 4:
            chunks = _split_into_chunks(content, min(CHUNK_BYTES, size))
            content = zstandard.train_dictionary(
                size, chunks, k=200, d=6, level=COMPRESSION_LEVEL
            ).as_bytes()
        return pa.table(
            {
                "label": rows["label"][:1],
                "dictionary": [content[: size * TEXT_TO_DICTIONARY_RATIO]],
            }
        )

    dictionaries = dict(
        sample.groupBy("label")
        .applyInArrow(build_dictionary, "label int, dictionary binary")
        .collect()
    )
    return QualityClassifier(
        bytes(dictionaries.get(1, b"")), bytes(dictionaries.get(0, b""))
    )


def fit_calibration_curve(
    features: np.ndarray, is_good: np.ndarray, good_prior: float
) -> tuple[float, ...]:
    """Return logistic regression coefficients, intercept last. Good samples get ``good_prior`` of the total weight."""
    num_good = int(is_good.sum())
    num_bad = int((~is_good).sum())
    coefs = np.append(
        np.zeros(features.shape[1]), np.log(good_prior / (1 - good_prior))
    )
    if not num_good or not num_bad:
        return tuple(coefs.tolist())
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    weights = np.where(is_good, good_prior / num_good, (1 - good_prior) / num_bad)
    inputs = np.column_stack([features, np.ones(len(features))])

    def loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    for _ in range(50):
        fitted = _logistic(inputs @ coefs)
        hessian = inputs.T * (weights * fitted * (1 - fitted)) @ inputs + 1e-9 * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - fitted)))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return tuple(coefs.tolist())
