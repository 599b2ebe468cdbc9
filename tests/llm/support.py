"""Synthetic text generators and pure-Python reference implementations for the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from axlemart.operators.sets import create_local_table

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "digest",
    "document",
    "Guess",
    "edit",
    "quota",
    "class",
    "doc",
    "size",
    "label",
    "_salt",
    "_right_0",
)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds produce sequences with negligible overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefgé", k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited_words = list(words)
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        edited_words[index] = f"new{seed}x{index}"
    return edited_words


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema`` columns, joining word lists with spaces."""
    rows = [
        tuple(" ".join(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]
    return create_local_table(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'kept' AS {name}" for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result: DataFrame, source: DataFrame) -> None:
    assert result.dtypes[: len(source.columns)] == source.dtypes
    assert {
        value for row in result.select(*CONFLICTING_COLUMNS).collect() for value in row
    } == {"kept"}


def split_words(text: str | None) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ]


def shingles(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(
    texts: Sequence[str | None], threshold: float = 0.8
) -> list[int]:
    """Label each text with the lowest index in its connected component under weighted Jaccard similarity."""
    counts, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j]:
            overlap = sum(
                min(counts[i][key], counts[j][key])
                for key in counts[i].keys() & counts[j].keys()
            )
            is_similar = (
                overlap
                and overlap / (counts[i].total() + counts[j].total() - overlap)
                >= threshold
            )
            if is_similar or (texts[i] or "") == (texts[j] or ""):
                min_label, max_label = sorted([labels[i], labels[j]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
