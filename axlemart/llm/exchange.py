"""Exchange clustering of symbols into classes (Kneser and Ney 1993), distributed following Uszkoreit and Brants.

Each iteration counts the classes preceding and following each symbol across all sequences, then reassigns
symbols to the class that maximizes the likelihood of the class bigram model. Updates are simultaneous, so
iterations alternate between odd and even symbols to keep neighbouring assignments from oscillating.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from axlemart.llm.arrays import SLICE_BYTES, rebatch_by_size, to_utf8_buffer

# Terminates every sequence and implicitly precedes the first. It is the only member of the class with this id.
BOUNDARY_SYMBOL = 0

# Maximum number of symbols per shard, which bounds the size of each shard's count matrix.
SYMBOLS_PER_SHARD = 8192

_MOVE_BATCH_SIZE = 512


def get_code_dtype(num_symbols: int) -> np.dtype:
    """Return the little-endian dtype used to encode a vocabulary of ``num_symbols`` symbols."""
    return np.min_scalar_type(num_symbols).newbyteorder("<")


def pack_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def class_log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the class-dependent term of the log likelihood from class bigram counts."""
    return float(_n_log_n(bigrams).sum() - 2 * _n_log_n(bigrams.sum(axis=1)).sum())


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def _row_gains(
    bigrams: np.ndarray, current: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the off-diagonal gain in each class's row of ``bigrams`` from moving each symbol to that class."""
    rows = np.arange(len(current))
    gains = _n_log_n_delta(bigrams.T[current] - left, right[rows, current][:, None])
    gains[rows, current] = 0
    symbol_idx, next_class = np.nonzero(
        right * (np.arange(len(bigrams)) != current[:, None])
    )
    counts = right[symbol_idx, next_class]
    entry_idx = np.arange(len(symbol_idx))
    # Deduplicate (count, column) pairs: most counts are small, so many symbols share the same pair.
    unique_keys, inverse = np.unique(
        counts * len(bigrams) + next_class, return_inverse=True
    )
    deltas = _n_log_n_delta(
        bigrams.T[unique_keys % len(bigrams)], unique_keys[:, None] // len(bigrams)
    )[inverse]
    deltas[entry_idx, current[symbol_idx]] = _n_log_n_delta(
        bigrams[current[symbol_idx], next_class] - counts, counts
    )
    deltas[entry_idx, next_class] = 0
    nonempty_rows, starts = np.unique(symbol_idx, return_index=True)
    gains[nonempty_rows] += np.add.reduceat(deltas, starts)
    return gains


def find_best_class(
    bigrams: np.ndarray,
    current: np.ndarray | int,
    left: np.ndarray,
    right: np.ndarray,
    self_loops: np.ndarray | int,
) -> np.ndarray | int:
    """Return the class that maximizes the likelihood for a symbol now in class ``current``.

    ``left`` and ``right`` count its neighbours by class, and ``self_loops`` counts how often it follows
    itself. Accepts a single symbol or a batch with one row per symbol.
    """
    shape = np.shape(current)
    current = np.atleast_1d(current)
    self_loops = np.reshape(self_loops, (-1, 1))
    is_current = np.arange(len(bigrams)) == current[:, None]
    symbol_counts = right.sum(axis=-1, keepdims=True)
    left = left - self_loops * is_current
    right = right - self_loops * is_current
    within_class = left + right + self_loops
    gain = _row_gains(bigrams, current, left, right) + _row_gains(
        bigrams.T, current, right, left
    )
    gain += _n_log_n_delta(bigrams.diagonal() - within_class * is_current, within_class)
    gain -= 2 * _n_log_n_delta(
        bigrams.sum(axis=1) - symbol_counts * is_current, symbol_counts
    )
    gain[:, BOUNDARY_SYMBOL] = -np.inf
    return np.where(
        gain.max(axis=1) > gain[is_current], gain.argmax(axis=1), current
    ).reshape(shape)[()]


def cluster_symbols(
    sequences: DataFrame, num_symbols: int, num_classes: int, num_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class assignments and class bigram counts with the highest likelihood across all iterations.

    ``sequences`` is a materialized table whose binary ``text`` holds symbols encoded per ``get_code_dtype``.
    Context counts are sparse and aggregated by shard. Only the assignments are held in memory in full, at
    one byte per symbol for up to 255 classes.
    """
    assignments = np.resize(
        np.arange(1, num_classes, dtype=get_code_dtype(num_classes)), num_symbols
    )
    assignments[BOUNDARY_SYMBOL] = BOUNDARY_SYMBOL
    sequences = sequences.coalesce(
        4 * sequences.sparkSession.sparkContext.defaultParallelism
    )
    bigrams = _count_class_bigrams(sequences, assignments, num_classes)
    best = assignments, bigrams
    for iteration in range(num_iterations):
        assignments = _run_exchange_step(
            sequences, assignments, bigrams, (1 + iteration) % 2
        )
        bigrams = _count_class_bigrams(sequences, assignments, num_classes)
        best = max(
            best,
            (assignments, bigrams),
            key=lambda candidate: class_log_likelihood(candidate[1]),
        )
    return best


def _count_class_bigrams(
    sequences: DataFrame, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Count class bigrams for the given class assignments."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigrams = np.zeros(num_classes**2, np.int64)
        for batch in rebatch_by_size(batches):
            class_ids = assignments.take(
                to_utf8_buffer(batch["text"])[0].view(get_code_dtype(len(assignments)))
            ).astype(np.int64)
            bigrams += np.bincount(
                np.roll(class_ids, 1) * num_classes + class_ids, minlength=len(bigrams)
            )
        yield pa.record_batch({"pairs": [bigrams.tobytes()]})

    partial_counts = (
        np.frombuffer(row.pairs, np.int64)
        for row in sequences.mapInArrow(count_bigrams, "pairs binary").collect()
    )
    return sum(partial_counts, np.zeros(num_classes**2, np.int64)).reshape(
        num_classes, num_classes
    )


def _run_exchange_step(
    sequences: DataFrame, assignments: np.ndarray, bigrams: np.ndarray, parity: int
) -> np.ndarray:
    """Reassign the odd or even symbols, as selected by ``parity``, and return the updated assignments."""
    num_classes = len(bigrams)
    num_active = len(assignments[parity::2])
    num_shards = max(
        math.ceil(num_active / SYMBOLS_PER_SHARD),
        sequences.sparkSession.sparkContext.defaultParallelism,
    )
    # Each shard has one row per symbol: left class counts, right class counts and the self-loop count.
    height = math.ceil(num_active / num_shards)
    width = 2 * num_classes + 1
    index_dtype = get_code_dtype(num_shards * height * width)

    def get_shard_slice(shard: int) -> slice:
        return slice(parity + 2 * shard, None, 2 * num_shards)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 16 * SLICE_BYTES):
            codes = to_utf8_buffer(batch["text"])[0].view(
                get_code_dtype(len(assignments))
            )
            positions = np.flatnonzero(
                (codes & 1 == parity) & (codes != BOUNDARY_SYMBOL)
            )
            symbol = codes[positions]
            left = codes[positions - 1]
            right = codes.take(positions + 1, mode="wrap")
            row, shard = np.divmod((symbol >> 1).astype(index_dtype), num_shards)
            start = (shard * height + row) * width
            indices = [
                start + assignments[left],
                start + num_classes + assignments[right],
                start[symbol == right] + 2 * num_classes,
            ]
            cells, counts = np.unique(np.concatenate(indices), return_counts=True)
            offsets = np.searchsorted(cells, np.arange(num_shards + 1) * height * width)
            columns = {
                "cells": pack_sequences(cells, offsets),
                "times": pack_sequences(counts.astype(np.uint32), offsets),
            }
            yield pa.record_batch({"share": np.arange(num_shards), **columns}).filter(
                np.diff(offsets) > 0
            )

    def reassign_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        counts = np.zeros(height * width, np.int64)
        for batch in batches:
            cells = (
                to_utf8_buffer(batch["cells"])[0].view(index_dtype).astype(np.int64)
                - shard * height * width
            )
            np.add.at(
                counts,
                cells,
                to_utf8_buffer(batch["times"])[0].view(np.uint32).astype(np.int64),
            )
        shard_assignments = assignments[get_shard_slice(shard)].copy()
        for start in range(0, len(shard_assignments), _MOVE_BATCH_SIZE):
            current = shard_assignments[start : start + _MOVE_BATCH_SIZE]
            rows = counts.reshape(height, width)[start : start + len(current)]
            current[:] = find_best_class(
                bigrams,
                current,
                rows[:, :num_classes],
                rows[:, num_classes:-1],
                rows[:, -1],
            )
        yield pa.record_batch(
            {"share": [shard], "chosen": [shard_assignments.tobytes()]}
        )

    partial_counts = sequences.mapInArrow(
        count_contexts, "share bigint, cells binary, times binary"
    )
    new_assignments = assignments.copy()
    for row in (
        partial_counts.groupBy("share")
        .applyInArrow(reassign_shard, "share bigint, chosen binary")
        .collect()
    ):
        new_assignments[get_shard_slice(row.share)] = np.frombuffer(
            row.chosen, assignments.dtype
        )
    return new_assignments
