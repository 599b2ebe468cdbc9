"""NumPy and Arrow building blocks for the work inside a task, which goes by slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

import axlemart

# Functions and models travel with their tasks, so executors need no install.
cloudpickle.register_pickle_by_value(axlemart)

SLICE_BYTES = 512 << 10

# What a row costs besides its text. It keeps a slice of very short texts from having very many rows.
ROW_BYTES = 1024


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one. The constants are those of the SplitMix64 generator."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive groups of these sizes: the group of each member, and its position in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The values between consecutive bounds, as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text in them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def compute_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Runs of rows with about ``size`` bytes each. No text is ever cut."""
    _, starts = np.unique(
        counts_to_offsets(_estimate_row_bytes(texts))[:-1] // size, return_index=True
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose ``text`` column has about ``size`` bytes."""
    return (
        batch[rows]
        for batch in batches
        for rows in compute_text_slices(batch["text"], size)
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like ``in_slices`` for rows sorted by integer ``keys``, but no group is cut. Adds the groups' bounds."""
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        changes = np.any([np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0)
        starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
        _, cuts = np.unique(
            counts_to_offsets(_estimate_row_bytes(rows["text"]))[starts[:-1]]
            // SLICE_BYTES,
            return_index=True,
        )
        for first, last in pairwise([*cuts, len(starts) - 1]):
            yield rows[starts[first] : starts[last]], starts[first : last + 1] - starts[
                first
            ]
        unfinished = rows[starts[-1] :]
    if unfinished is not None:
        yield unfinished, np.array([0, len(unfinished)])


def apply_text_udf(
    work: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    size: int = SLICE_BYTES,
) -> Column:
    """The column that ``work`` computes from slices of texts."""

    def in_turn(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [work(texts[rows]) for rows in compute_text_slices(texts, size)]
        )

    # Were it marked deterministic, the optimizer would run it a second time for a filter on its result.
    return arrow_udf(in_turn, result_type).asNondeterministic()(text)
