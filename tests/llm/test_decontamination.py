"""Tests for fuzzy matching of benchmark items against a dynamic-programming edit distance reference."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from axlemart.llm.decontamination import (
    SegmentIndex,
    build_contamination_report,
    drop_contaminated,
    substring_edit_distance,
    find_contaminated_texts,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_words,
    add_conflicting_columns,
)

WORD_STRATEGY = st.sampled_from(["a", "b", "c"])


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(
    st.lists(WORD_STRATEGY, min_size=1, max_size=80),
    st.lists(WORD_STRATEGY, max_size=90),
)
@settings(deadline=None, max_examples=300)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@given(
    st.lists(st.lists(WORD_STRATEGY, max_size=14), max_size=4),
    st.lists(st.lists(WORD_STRATEGY, max_size=50), max_size=4),
    st.sampled_from([0.0, 0.25, 0.5]),
)
@settings(deadline=None, max_examples=400)
def test_segment_index_finds_all_matches_within_error_rate(items, texts, error_rate):
    index = SegmentIndex(
        pa.array(map(" ".join, items), pa.string()), error_rate, min_words=2
    )
    expected = [
        (text_idx, item_idx, edits)
        for text_idx, words in enumerate(texts)
        for item_idx, pattern in enumerate(items)
        if pattern
        and (edits := reference_edit_distance(pattern, words))
        <= (len(pattern) * error_rate if len(pattern) >= 2 else 0)
    ]
    assert (
        sorted(index.matches(pa.array(map(" ".join, texts), pa.string()))) == expected
    )


def test_contaminated_documents_are_reported_and_dropped(spark, as_if_large):
    short_item = generate_words(1, 20)
    long_item = generate_words(2, 100)
    filler = generate_words(3, 30)
    items = [
        (10, short_item),
        (10, short_item),
        (11, long_item),
        (12, None),
        (13, ""),
        (14, filler[:3:2]),
        (None, generate_words(9, 9)),
    ]
    rows = [
        (1, generate_words(4, 200_000) + short_item),
        (2, filler + replace_random_words(short_item, 0, 4) + filler),
        (3, filler + replace_random_words(short_item, 0, 5) + filler),
        (
            4,
            "“"
            + "”,\n".join(short_item).upper()
            + " "
            + " ".join(long_item[:40] + ["added"] + long_item[45:]),
        ),
        (5, None),
        (6, ""),
        (7, filler),
        (7, filler),
        (None, long_item[3:]),
        (8, generate_words(9, 9)),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    matches_df = find_contaminated_texts(
        docs, documents(spark, items).toDF("item_id", "text"), block_bytes=600
    )

    report = build_contamination_report(docs, matches_df).collect()
    actual = {
        row.doc_id: (row.item_ids, row.edits) for row in report if row.contaminated
    }
    assert actual == {
        1: ([10], 0),
        2: ([10], 4),
        4: ([10, 11], 0),
        None: ([11], 3),
        8: ([], 0),
    }
    assert len(report) == len(rows)
    clean_df = drop_contaminated(docs, matches_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 5, 6, 7, 7]
    assert_columns_preserved(clean_df, docs)


def test_short_items_require_exact_match(spark):
    filler = generate_words(3, 30)
    items = documents(spark, [(10, filler[:2]), (11, filler[5:9]), (12, "?!")]).toDF(
        "item_id", "text"
    )
    docs = documents(
        spark, [(1, filler), (2, replace_random_words(filler[5:9], 0, 1)), (3, "?!")]
    )
    report = build_contamination_report(
        docs, find_contaminated_texts(docs, items, error_rate=0.5)
    ).collect()
    assert {
        row.doc_id: (row.item_ids, row.edits) for row in report if row.contaminated
    } == {1: ([10, 11], 0)}


def test_matches_cjk_items_without_word_boundaries():
    # The question and its surrounding text are synthetic test data.
    item = "这辆蓝色汽车每小时行驶多少公里"
    texts = [f"请问{item}呢", f"请问{item.replace('蓝', '红')}呢", "这辆汽车很旧"]
    assert sorted(SegmentIndex(pa.array([item]), 0.2, 5).matches(pa.array(texts))) == [
        (0, 0, 0),
        (1, 0, 1),
    ]


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, generate_words(1, 20))])
    empty_df = documents(spark, [])
    assert (
        drop_contaminated(
            docs, find_contaminated_texts(docs, empty_df.toDF("item_id", "text"))
        ).count()
        == 1
    )
    assert (
        build_contamination_report(
            empty_df, find_contaminated_texts(empty_df, docs.toDF("item_id", "text"))
        ).collect()
        == []
    )
