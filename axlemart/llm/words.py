"""Vectorized hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlemart.llm.arrays import (
    counts_to_offsets,
    expand_group_indices,
    mix64,
    to_utf8_buffer,
)

# Lookup tables of word bytes: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

# Base of the polynomial n-gram hash. Any odd number works.
_HASH_BASE = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Multisets:
    """Multisets stored contiguously: multiset ``i`` has the distinct ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def unrolled(self) -> Multisets:
        """Expand to plain sets with one element per unit of weight, preserving weighted Jaccard similarity."""
        value_idx, copy_idx = expand_group_indices(self.weights)
        bounds = counts_to_offsets(self.weights)[self.bounds]
        return Multisets(
            self.values[value_idx] + mix64(copy_idx),
            np.ones(len(value_idx), np.int64),
            bounds,
        )


class TokenizedTexts:
    """The words of a batch of texts, indexed across the batch. ASCII case is ignored, and nulls have no words.

    Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends`` are the word
    offsets in the batch's UTF-8 buffer, and ``text_starts`` are the text offsets.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE):
        data, self.text_starts = to_utf8_buffer(pc.ascii_lower(texts))
        in_word = np.concatenate([[False], word_bytes.take(data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.text_starts] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = _hash_ranges(data, self.starts, self.ends)
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * self._powers(_HASH_BASE))]
        )
        self._inverses = self._powers(pow(_HASH_BASE, -1, 2**64))

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.hashes), base, np.uint64))

    def sequences(
        self, first_words: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Hash the n-grams of ``length`` words that start at the word indices ``first_words``."""
        return mix64(
            (self._sums[first_words + length] - self._sums[first_words])
            * self._inverses[first_words]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        text_idx, position = expand_group_indices(
            np.maximum(self.counts - length + 1, 0)
        )
        return text_idx, self.bounds[text_idx] + position

    def shingles(
        self, length: int, selection: np.ndarray | slice = slice(None)
    ) -> Multisets:
        """Return the selected texts' ``length``-word shingles, weighted by count. A shorter text is one shingle."""
        lengths = np.minimum(self.counts[selection], length)
        first_words = self.bounds[:-1][selection]
        counts = np.where(lengths > 0, self.counts[selection] - lengths + 1, 0)
        text_idx, position = expand_group_indices(counts)
        hashes = self.sequences(first_words[text_idx] + position, lengths[text_idx])
        bounds = counts_to_offsets(counts)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        run_starts = np.flatnonzero((position == 0) | (hashes != np.roll(hashes, 1)))
        return Multisets(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            np.searchsorted(run_starts, bounds),
        )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    range_idx, chunk_idx = expand_group_indices(chunk_counts)
    offset = starts[range_idx] + 8 * chunk_idx
    remaining = ends[range_idx] - offset
    chunks = uint64_view[offset] << (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    return np.add.reduceat(
        mix64(chunks + remaining.astype(np.uint64) * _HASH_BASE),
        counts_to_offsets(chunk_counts)[:-1],
    )
