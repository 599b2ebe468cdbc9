"""Find exact duplicate passages that start or end mid-paragraph, which paragraph-level LSH misses.

Each window of ``min_words`` words gets an anchor: a single-value MinHash, i.e. the minimum hash of its shorter
n-grams. Identical windows have identical anchors, and adjacent windows usually share one (winnowing;
Schleimer, Wilkerson and Aiken 2003), so one row represents a run of windows. If all runs with an anchor have
the same words, they are deduplicated as whole runs. Only the remaining runs are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from axlemart.llm.arrays import rebatch_by_size
from axlemart.llm.tables import stored_steps
from axlemart.llm.words import TokenizedTexts
from axlemart.operators.joins import lookup, sparse_lookup
from axlemart.operators.tuning import repartition_small_scan
from axlemart.storage.scratch import materialize

_SPAN_SCHEMA = (
    "doc bigint, variant int, start int, stop int, anchor bigint, content bigint"
)
_SPAN_COLUMNS = ("doc", "variant", "start", "stop")


class _WordWindows:
    """All sliding windows of ``length`` words in a batch of documents, each with its ``row`` and ``anchor``."""

    def __init__(self, batch: pa.RecordBatch, length: int):
        self._batch = batch
        self._length = length
        self._words = TokenizedTexts(batch["text"])
        self.row, self._first = self._words.windows(length)
        anchor_words = (length + 2) // 3
        min_hashes = self._words.sequences(
            np.arange(len(self._words.hashes) - anchor_words + 1), anchor_words
        )
        width, target_width = 1, length - anchor_words + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        self.anchor = min_hashes[self._first].view(np.int64)

    def stretches(
        self, first_window: np.ndarray, num_windows: np.ndarray | int
    ) -> pa.RecordBatch:
        """Return the byte range and hash of each span of ``num_windows`` windows starting at ``first_window``."""
        row_idx = self.row[first_window]
        first_word = self._first[first_window]
        length = self._length + num_windows - 1
        text_start = self._words.text_starts[row_idx]
        return pa.record_batch(
            {
                "doc": self._batch["doc"].take(row_idx),
                "variant": self._batch["variant"].take(row_idx),
                "start": (self._words.starts[first_word] - text_start).astype(np.int32),
                "stop": (self._words.ends[first_word + length - 1] - text_start).astype(
                    np.int32
                ),
                "anchor": self.anchor[first_window],
                "content": self._words.sequences(first_word, length).view(np.int64),
            }
        )


def find_repeated_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the byte ranges (``start``, ``stop``) to remove from each ``doc`` and ``variant`` of ``texts``.

    The ranges can overlap, and cover exactly the windows of ``min_words`` words that also occur in a lower ``doc``.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            windows = _WordWindows(batch, min_words)
            is_run_start = (np.diff(windows.row, prepend=-1) != 0) | (
                windows.anchor != np.roll(windows.anchor, 1)
            )
            run_starts = np.flatnonzero(is_run_start)
            yield windows.stretches(
                run_starts, np.diff(run_starts, append=len(is_run_start))
            )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            windows = _WordWindows(batch, min_words)
            yield windows.stretches(
                np.flatnonzero(pc.is_in(windows.anchor, batch["anchors"].flatten())), 1
            )

    doc_range_aggs = F.min("doc").alias("first"), F.max("doc").alias("last")
    with stored_steps(texts.sparkSession) as save_result:
        runs = materialize(
            repartition_small_scan(texts).mapInArrow(extract_runs, _SPAN_SCHEMA), "runs"
        )
        anchors = runs.groupBy("anchor").agg(
            *doc_range_aggs, expr("min(content) = max(content) AS alike")
        )
        anchors = materialize(anchors.filter("first < last").drop("last"), "anchors")
        shared_runs = materialize(
            sparse_lookup(runs.drop("content"), anchors, ["anchor"]), "shared-runs"
        )

        ambiguous = (
            shared_runs.filter("NOT alike")
            .groupBy("doc", "variant")
            .agg(collect_set("anchor").alias("anchors"))
        )
        candidate_texts = sparse_lookup(
            texts,
            materialize(ambiguous, "doubtful"),
            ["doc", "variant"],
            like=shared_runs,
        )
        windows = materialize(
            candidate_texts.mapInArrow(extract_windows, _SPAN_SCHEMA), "windows"
        )
        duplicates = (
            windows.groupBy("anchor", "content")
            .agg(*doc_range_aggs)
            .filter("first < last")
            .drop("last")
        )
        matched = lookup(
            windows, materialize(duplicates, "repeats"), ["anchor", "content"], "inner"
        )

        duplicate_runs = shared_runs.filter("alike AND doc > first").select(
            *_SPAN_COLUMNS
        )
        return save_result(
            duplicate_runs.union(matched.filter("doc > first").select(*_SPAN_COLUMNS)),
            "passage-cuts",
        )
