"""Tests for paragraph and substring deduplication against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from axlemart.llm.paragraphs import minhash
from axlemart.llm.substrings import (
    remove_repeated_spans,
    find_repeated_spans,
    build_repeat_report,
)
from axlemart.llm.words import TokenizedTexts
from tests.llm.support import (
    assert_columns_preserved,
    brute_force_clusters,
    documents,
    replace_random_words,
    generate_words,
    split_words,
    add_conflicting_columns,
)


def lines(*paragraphs: list[str]) -> str:
    return "\n".join(" ".join(words) for words in paragraphs)


def brute_force_substring_dedup(texts: list[str | None]) -> list[list[str]]:
    removed = set()
    first_doc_by_ngram = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        words, start = split_words(text), 0
        for offset in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[offset : offset + 50]), doc_id
                )
                < doc_id
            ):
                removed.update((doc_id, pos) for pos in range(offset, offset + 50))
        for line in (text or "").split("\n"):
            stop = start + len(split_words(line))
            if stop - start >= 50:
                paragraphs.append((doc_id, range(start, stop), line))
            start = stop
    for (doc_id, positions, _), representative_idx in zip(
        paragraphs, brute_force_clusters([paragraph[2] for paragraph in paragraphs])
    ):
        if paragraphs[representative_idx][0] < doc_id:
            removed.update((doc_id, pos) for pos in positions)
    return [
        [
            word
            for pos, word in enumerate(split_words(text))
            if (doc_id, pos) not in removed
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_minhash_estimates_jaccard_similarity():
    words = generate_words(0, 304)
    signatures = minhash(
        TokenizedTexts(pa.array([lines(words[:204]), lines(words[100:])])).shingles(5),
        3000,
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(1 / 3, abs=0.03)


def test_deduplicated_text_matches_brute_force(spark, as_if_large):
    passage = generate_words(1, 70)
    paragraph = generate_words(2, 99)
    heading = generate_words(3, 8)
    long_passage = generate_words(4, 120_000)
    reworded = [*paragraph[:49], "changed", *paragraph[50:]]
    texts = [
        lines(
            heading,
            generate_words(10, 90) + passage + generate_words(11, 200),
            paragraph,
        ),
        lines(heading, reworded, generate_words(12, 60)),
        lines(
            generate_words(13, 300) + passage[:30],
            [word.title() for word in passage[30:31]] + passage[31:],
        ),
        lines(generate_words(14, 100) + passage[:49] + generate_words(15, 100)),
        lines(generate_words(16, 100) + passage[20:] + generate_words(17, 100)),
        lines(generate_words(18, 60), generate_words(18, 60)),
        lines(long_passage),
        lines(generate_words(19, 80) + long_passage[-55:]),
        lines(paragraph),
        lines(["spam"] * 300),
        lines(heading + ["spam"] * 80 + heading),
        *(
            lines(
                generate_words(seed, 70)
                + replace_random_words(passage, seed, seed % 2)
                + generate_words(-seed * 7, 9)
            )
            for seed in range(30, 50)
        ),
        "",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    report = (
        build_repeat_report(docs, find_repeated_spans(docs)).orderBy("doc_id").collect()
    )

    assert [split_words(row.text) for row in report] == brute_force_substring_dedup(
        texts
    )
    assert report[1].text == lines(heading, generate_words(12, 60))
    assert [row.has_repeats for row in report[:9]] == [
        False,
        True,
        True,
        False,
        True,
        False,
        False,
        True,
        True,
    ]
    for row, text in zip(report, texts, strict=True):
        removed_words = [
            word
            for span in row.removed_spans
            for word in split_words(text[span.start : span.stop])
        ]
        assert (
            len(removed_words)
            == row.removed_words
            == len(split_words(text)) - len(split_words(row.text))
        )
        assert row.has_repeats or row.text == text


def test_removes_consecutive_short_near_duplicate_paragraphs(spark):
    original = [generate_words(seed, 25) for seed in range(4)]
    unique_paragraph = generate_words(9, 30)
    reworded = [[*words[:-1], "changed"] for words in original]
    non_consecutive = lines(reworded[0], generate_words(10, 3), reworded[1])
    rows = [
        (1, lines(*original)),
        (2, lines(unique_paragraph, *reworded)),
        (3, lines(reworded[3], [], reworded[1], generate_words(11, 5))),
        (4, non_consecutive),
        (4, non_consecutive),
    ]
    docs = documents(spark, rows)
    report = (
        build_repeat_report(docs, find_repeated_spans(docs)).orderBy("doc_id").collect()
    )
    assert [row.text for row in report] == [
        lines(*original),
        lines(unique_paragraph),
        lines(generate_words(11, 5)),
        non_consecutive,
        non_consecutive,
    ]


def test_handles_edge_cases_and_preserves_columns(spark):
    shared = generate_words(1, 60)
    prefix = generate_words(2, 40)
    suffix = generate_words(3, 40)
    rows = [
        (1, shared),
        (1, shared),
        (2, shared),
        (2, prefix + shared),
        (None, shared + suffix),
        (3, ""),
        (4, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeated_spans(docs, find_repeated_spans(docs))
    expected = [
        (1, lines(shared)),
        (1, lines(shared)),
        (2, lines(prefix)),
        (3, ""),
        (4, None),
        (None, lines(suffix)),
    ]
    assert (
        sorted(((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str)
        == expected
    )
    assert_columns_preserved(deduplicated_df, docs)


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert remove_repeated_spans(docs, find_repeated_spans(docs)).collect() == []
