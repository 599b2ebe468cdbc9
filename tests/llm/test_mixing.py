"""Tests for source mixing against a sort-based reference and directly computed targets."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from axlemart.llm.mixing import SourceMixer
from axlemart.operators.sets import create_local_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    add_conflicting_columns,
)


def reference_mixing_targets(
    sizes: dict, weights: dict, size_ratio: float, max_repeats: int
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_words = size_ratio * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_words * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 4000 + ["Z"] * 30 + ["a"] * 1500 + ["é"] * 900 + [None] * 1200
    rows = [
        (doc_id, "w\t" * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "no\xa0id here", "a"),
        (-1, None, "void"),
        (-2, "long " * 20_000, "Z"),
        *[(-3, "twice", "a")] * 2,
    ]
    return add_conflicting_columns(documents(spark, rows, "source string"))


def test_per_source_cutoffs_match_sort_based_reference(docs, as_if_large):
    mixer = SourceMixer(docs)
    rows = mixer.report(mixer.plan(mixer.weights_in_turn([3, 1, 2]), 1.5, 2)).collect()
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_mixing_targets(
        sizes, {"Z": 3, "a": 1, "hot": 2, "void": 3, "é": 1, None: 2}, 1.5, 2
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        row.source_size == sizes[row.source] and row.taken <= 2 * row.size
        for row in rows
    )
    assert len(rows) == docs.count() and {
        row.size for row in rows if row.doc_id is None
    } == {2}

    sorted_rows = docs.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 1)
    ).collect()
    for source, target in targets.items():
        word_counts = [
            len(re.findall(r"[^ \t]+", row.text or ""))
            for row in sorted_rows
            if row.source == source
        ]
        min_error = min(
            abs(total - target) for total in accumulate(word_counts * 2, initial=0)
        )
        assert abs(sampled_words[source] - target) == pytest.approx(min_error)


def test_smaller_mix_is_deterministic_subset_of_larger_mix(spark, docs):
    weights = create_local_table(
        spark,
        [("hot", 2.0), ("a", 1.0), ("Z", None), ("gone", 9.0)],
        "source string, weight double",
    )

    def count_sampled_rows(df, size_ratio):
        mixer = SourceMixer(df)
        plan = mixer.plan(weights, size_ratio, 3)
        sampled_df = mixer.draw(plan)
        assert_columns_preserved(sampled_df, docs)
        assert not re.search(
            "Python|Pandas|Arrow|Sort ",
            sampled_df._jdf.queryExecution().executedPlan().toString(),
        )
        counts = Counter(
            (row.doc_id, row.source, row.epoch) for row in sampled_df.collect()
        )
        assert counts.total() == mixer.report(plan).agg(F.sum("copies")).first()[0]
        return counts

    small_mix = count_sampled_rows(docs, 0.3)
    large_mix = count_sampled_rows(docs, 1.2)
    assert small_mix < large_mix and small_mix == count_sampled_rows(
        docs.repartition(5), 0.3
    )
    assert {source for _, source, _ in large_mix} == {"hot", "a"}


def test_handles_empty_table(spark):
    mixer = SourceMixer(documents(spark, [], "source string"))
    plan = mixer.plan(mixer.weights_in_turn([1]))
    assert mixer.report(plan).collect() == mixer.draw(plan).collect() == []
