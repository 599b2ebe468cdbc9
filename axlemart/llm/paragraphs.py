"""Find paragraphs that are near-duplicates of one in an earlier document, using MinHash LSH banding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, when

from axlemart.llm.arrays import expand_group_indices, rebatch_by_size, mix64
from axlemart.llm.banding import LshBanding, cluster_by_similarity
from axlemart.llm.tables import stored_steps, text_digest
from axlemart.llm.words import Multisets, TokenizedTexts
from axlemart.operators.joins import lookup, with_group_totals
from axlemart.operators.tuning import repartition_small_scan
from axlemart.storage.scratch import materialize

_SKETCH_SCHEMA = "doc bigint, variant int, start int, bytes int, place int, words int, text string, bands array<bigint>"


def minhash(sets: Multisets, num_hashes: int) -> np.ndarray:
    """Compute one MinHash signature per non-empty set, using ``num_hashes`` multiplicative permutations."""
    elements = (sets.values >> 32).astype(np.uint32)
    multipliers = (mix64(np.arange(num_hashes)) | 1).astype(np.uint32)
    return np.column_stack(
        [
            np.minimum.reduceat(elements * multiplier, sets.bounds[:-1])
            for multiplier in multipliers
        ]
    )


def find_repeated_paragraphs(
    texts: DataFrame,
    min_words: int,
    shingle_words: int,
    threshold: float,
    banding: LshBanding,
) -> DataFrame:
    """Return the byte ranges (``start``, ``stop``) to remove from each ``doc`` and ``variant`` of ``texts``.

    A paragraph is a line with at least one word. Paragraphs are clustered by verified matches, and one is a
    duplicate if its cluster also occurs in a lower ``doc``. Duplicates of at least ``min_words`` words are
    removed. Shorter ones are removed only if they total that many words within a run of consecutive
    duplicates, so an isolated heading is kept.
    """

    def sketch_paragraphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            split = pc.split_pattern(batch["text"].fill_null(""), "\n")
            lines, (row_idx, newlines_before) = split.flatten(), expand_group_indices(
                split.value_lengths().to_numpy()
            )
            words = TokenizedTexts(lines)
            line_idx = np.flatnonzero(words.counts)
            first_line_idx = line_idx - newlines_before[line_idx]
            start = (
                words.text_starts[line_idx]
                - words.text_starts[first_line_idx]
                + newlines_before[line_idx]
            )
            signatures = minhash(
                words.shingles(shingle_words, line_idx).unrolled(), banding.hashes
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_idx[line_idx]),
                    "variant": batch["variant"].take(row_idx[line_idx]),
                    "start": start.astype(np.int32),
                    "bytes": np.diff(words.text_starts)[line_idx].astype(np.int32),
                    "place": (
                        words.bounds[line_idx] - words.bounds[first_line_idx]
                    ).astype(np.int32),
                    "words": words.counts[line_idx].astype(np.int32),
                    "text": lines.take(line_idx),
                    "bands": banding.keys(signatures, np.ones(len(line_idx), bool)),
                }
            )

    with stored_steps(texts.sparkSession) as save_result:
        sketched = (
            repartition_small_scan(texts)
            .mapInArrow(sketch_paragraphs, _SKETCH_SCHEMA)
            .withColumn("digest", text_digest())
        )
        sketches = materialize(sketched.drop("text"), "paragraphs")
        lines = texts.select(explode(F.split("text", "\n")).alias("text"))
        lines = lines.filter("text != ''").withColumn("digest", text_digest())
        clusters = cluster_by_similarity(sketches, lines, shingle_words, threshold)
        members = materialize(
            lookup(sketches.drop("bands"), clusters, ["digest"]).drop("digest"),
            "members",
        )
        duplicates = with_group_totals(
            members, ["class"], F.min("doc").alias("first")
        ).filter("doc > first")
        spans = _filter_by_min_words(duplicates, min_words)
        return save_result(
            spans.selectExpr("doc", "variant", "start", "start + bytes AS stop"),
            "paragraph-cuts",
        )


def _filter_by_min_words(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Return duplicates that reach ``min_words`` words, alone or summed with the other short ones in their run."""
    duplicates = duplicates.select(
        "doc", "variant", "start", "bytes", "place", "words"
    ).distinct()
    words = col("words")
    doc_window = Window.partitionBy("doc", "variant").orderBy("place")
    # Gaps and islands: all paragraphs in a run are preceded by the same number of non-duplicate words.
    runs = duplicates.withColumn(
        "run", col("place") + words - F.sum(words).over(doc_window)
    )
    short_total = F.sum(when(words < min_words, words)).over(
        Window.partitionBy("doc", "variant", "run")
    )
    return runs.withColumn("reach", greatest(words, short_total)).filter(
        col("reach") >= min_words
    )
