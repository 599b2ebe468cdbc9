"""Detect benchmark contamination in a corpus with word-level approximate matching.

An item that allows ``k`` edits is split into ``k + 1`` segments, so any match contains at least one segment
unchanged. Only the windows around exact segment matches are verified, using the bit-parallel edit distance
of Myers (1999). An edit inserts, deletes or substitutes one word; case, whitespace and punctuation are
ignored. In scripts written without spaces, each character counts as a word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from axlemart.functions.names import unused_name
from axlemart.llm.arrays import expand_group_indices, rebatch_by_size
from axlemart.llm.tables import stored_steps, text_digest
from axlemart.llm.words import ALPHANUMERIC, TokenizedTexts
from axlemart.operators.joins import lookup
from axlemart.operators.tuning import repartition_small_scan
from axlemart.storage.scratch import materialize

_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Yi}]"

_FILTER_BITS = 22


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    cleaned = pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")
    return TokenizedTexts(
        pc.utf8_lower(
            pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        ),
        ALPHANUMERIC,
    )


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class SegmentIndex:
    """An index of benchmark item segments, keyed by hash."""

    def __init__(self, items: pa.Array, error_rate: float, min_words: int):
        words = _tokenize_normalized(items)
        self._words = words.hashes
        self._bounds = words.bounds
        self._budgets = np.floor(words.counts * error_rate + 1e-9).astype(np.int64)
        self._budgets[words.counts < min_words] = 0
        item_idx, segment_idx = expand_group_indices(
            np.where(words.counts > 0, self._budgets + 1, 0)
        )
        start, stop = (
            words.counts[item_idx] * boundary // (self._budgets[item_idx] + 1)
            for boundary in (segment_idx, segment_idx + 1)
        )
        hashes = words.sequences(words.bounds[item_idx] + start, stop - start)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._offsets = start[order]
        self._piece_lengths = np.unique(stop - start).tolist()
        # This hash-prefix filter rejects nearly every corpus n-gram with a single lookup.
        self._may_be_piece = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_piece[hashes >> (64 - _FILTER_BITS)] = True

    def _hits(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """For each exact segment match, yield the text index, item index and the item's implied start position."""
        for length in self._piece_lengths:
            text_idx, window_starts = words.windows(length)
            hashes = words.sequences(window_starts, length)
            candidates = np.flatnonzero(
                self._may_be_piece[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self._hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            hit_idx, ordinals = expand_group_indices(high - low)
            window_idx = candidates[hit_idx]
            segment_idx = low[hit_idx] + ordinals
            item_starts = window_starts[window_idx] - self._offsets[segment_idx]
            yield from zip(
                text_idx[window_idx].tolist(),
                self._items[segment_idx].tolist(),
                item_starts.tolist(),
                strict=True,
            )

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and minimum edit distance of each match within the item's edit limit."""
        words = _tokenize_normalized(texts)
        candidate_starts = defaultdict(set)
        for text_idx, item_idx, item_start in self._hits(words):
            candidate_starts[text_idx, item_idx].add(item_start)
        for (text_idx, item_idx), positions in candidate_starts.items():
            pattern, max_edits = (
                self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]],
                self._budgets[item_idx],
            )
            starts = np.maximum(
                np.sort(list(positions)) - max_edits, words.bounds[text_idx]
            )
            stops = np.minimum(
                starts + len(pattern) + 2 * max_edits, words.bounds[text_idx + 1]
            )
            # Merge overlapping windows so that each word is scanned at most once per item.
            has_gap = starts[1:] > stops[:-1]
            windows = zip(
                starts[np.append(True, has_gap)],
                stops[np.append(has_gap, True)],
                strict=True,
            )
            edits = min(
                substring_edit_distance(
                    pattern.tolist(), words.hashes[start:stop].tolist()
                )
                for start, stop in windows
            )
            if edits <= max_edits:
                yield text_idx, item_idx, edits


def _match_benchmark_items(
    texts: DataFrame, items: DataFrame, error_rate: float, min_words: int
) -> DataFrame:
    """Match a block of benchmark items, and materialize the ``digest``, ``item_id`` and ``edits`` of each match."""
    items_table = items.toArrow()
    item_ids = items_table["item_id"].combine_chunks()
    index = SegmentIndex(items_table["text"].combine_chunks(), error_rate, min_words)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            text_idx, item_idx, edits = (
                np.array(list(index.matches(batch["text"])), np.int64).reshape(-1, 3).T
            )
            columns = {
                "digest": batch["digest"].take(text_idx),
                "item_id": item_ids.take(item_idx),
                "edits": edits,
            }
            yield pa.record_batch(columns)

    schema = f"digest binary, item_id {dict(items.dtypes)['item_id']}, edits bigint"
    return materialize(texts.mapInArrow(find_matches, schema), "matches")


def find_contaminated_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each distinct contaminated text's ``digest`` and ``leak`` (its ``item_ids`` and minimum ``edits``).

    A benchmark item (``item_id``, ``text``) allows ``floor(error_rate * word count)`` edits. Items shorter than
    ``min_words`` words must match exactly, and items with no words, including null and empty ones, never
    match. Items are deduplicated. The corpus is not shuffled: it is scanned once for every
    ``block_bytes`` of items.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    with stored_steps(docs.sparkSession) as persist_result:
        items = materialize(
            benchmark.select("item_id", "text").filter("text != ''").distinct(), "items"
        )
        n_blocks = math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
        )
        block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        texts = repartition_small_scan(docs.select("text")).withColumn(
            "digest", text_digest()
        )
        block_matches = [
            _match_benchmark_items(
                texts, items.filter(block_col == block_id), error_rate, min_words
            )
            for block_id in range(n_blocks)
        ]
        leak = struct(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.min("edits").alias("edits"),
        )
        return persist_result(
            reduce(DataFrame.unionByName, block_matches)
            .groupBy("digest")
            .agg(leak.alias("leak")),
            "leaks",
        )


def build_contamination_report(
    docs: DataFrame, contaminated_texts: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_ids`` and ``edits`` for each row.

    ``item_ids`` and ``edits`` are null for clean rows.
    """
    doc_digests = materialize(
        docs.select("doc_id", text_digest().alias("digest")), "digests"
    )
    return lookup(doc_digests, contaminated_texts, ["digest"]).select(
        "doc_id",
        col("leak").isNotNull().alias("contaminated"),
        coalesce(array_size("leak.item_ids"), lit(0)).alias("n_items"),
        "leak.*",
    )


def drop_contaminated(docs: DataFrame, contaminated_texts: DataFrame) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. Null and empty texts count as clean."""
    join_key = unused_name("digest", docs)
    keyed_docs = docs.withColumn(join_key, text_digest())
    return lookup(
        keyed_docs,
        contaminated_texts.select(col("digest").alias(join_key)),
        [join_key],
        "left_anti",
    ).drop(join_key)
