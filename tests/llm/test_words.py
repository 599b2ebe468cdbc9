"""Tests for executor-side tokenization and batching helpers against pure-Python references."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from axlemart.llm.arrays import rebatch_by_group, compute_text_slices
from axlemart.llm.words import TokenizedTexts
from tests.llm.support import shingles, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb\0é語 \t\n\v\xa0", max_size=40), max_size=8
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected, tokenized.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(tokenized.hashes.tolist()))


@given(st.lists(st.text("ab ", max_size=60), max_size=6))
@settings(deadline=None)
def test_shingles_are_counted_per_text(texts):
    multisets = TokenizedTexts(pa.array(texts, pa.string())).shingles(5)
    weights = [
        sorted(multisets.weights[start:stop].tolist())
        for start, stop in pairwise(multisets.bounds)
    ]
    assert weights == [sorted(shingles(text).values()) for text in texts]
    assert len(set(multisets.values.tolist())) == len(
        {shingle for text in texts for shingle in shingles(text)}
    )


def test_slices_cover_all_rows_and_split_after_long_text():
    assert compute_text_slices(pa.array(["a", "b" * 9000, None, "c"]), 4096) == [
        slice(0, 2),
        slice(2, 4),
    ]
    assert compute_text_slices(pa.array([], pa.string())) == []


def test_rebatch_merges_groups_split_across_batches():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 5, 5]
    batches = pa.table({"key": keys, "text": ["x" * 200_000] * len(keys)}).to_batches(
        max_chunksize=3
    )
    rebatched = rebatch_by_group(iter(batches), ["key"])
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, bounds in rebatched
        for start, stop in pairwise(bounds)
    ]
    assert groups == [[1] * 5, [2], [3, 3], [4], [5, 5]]
