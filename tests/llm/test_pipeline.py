"""End-to-end tests for the corpus pipeline, using documents with injected data quality issues."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from axlemart.storage.layer import Layer
from axlemart.storage.scratch import materialize
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_words,
    add_conflicting_columns,
)

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars bigint"


def test_each_stage_removes_only_its_targeted_defects(spark, tmp_path):
    passage = generate_words(100, 60)
    benchmark_item = generate_words(101, 25)
    clean_texts = [generate_words(seed, 150) for seed in range(12)]
    texts = dict(enumerate(clean_texts)) | {
        20: None,
        21: "1234 ...",
        22: "",
        30: clean_texts[0],
        31: replace_random_words(clean_texts[1], 0, 2),
        40: generate_words(40, 90) + passage,
        41: generate_words(41, 90) + passage + generate_words(42, 90),
        50: generate_words(50, 40_000) + replace_random_words(benchmark_item, 0, 2),
    }
    rows = [
        (doc_id, text, "xx", f"source{doc_id % 2}", 0) for doc_id, text in texts.items()
    ]
    rows += [rows[2], (None, generate_words(60, 50), None, None, None)]
    Layer(spark, str(tmp_path)).write(
        "benchmark", documents(spark, [(1, benchmark_item)]).toDF("item_id", "text")
    )
    docs = source_df = add_conflicting_columns(
        documents(spark, rows, EXTRA_COLUMNS_SCHEMA)
    )

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        prev_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)), name)
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.collect()) for df in (prev_docs, docs)
        )
        dropped_ids[name] = sorted(ids_before - ids_after)
        assert docs.dtypes == source_df.dtypes
    assert list(dropped_ids.values()) == [[20, 21, 22], [2, 30, 31], [], [50]]
    deduplicated_row = docs.filter("doc_id = 41").first()
    assert deduplicated_row.text == " ".join(
        generate_words(41, 90) + generate_words(42, 90)
    ) and deduplicated_row.n_chars == len(deduplicated_row.text)

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    words_before, words_after = (
        sum(len(row.text.split()) for row in df.collect()) for df in (docs, mixed_df)
    )
    assert abs(words_after - 1.5 * words_before) < 200
    assert_columns_preserved(mixed_df, source_df)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.write("documents", documents(spark, [], EXTRA_COLUMNS_SCHEMA))
    layer.write("benchmark", documents(spark, []).toDF("item_id", "text"))
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
        and mixed_df.collect() == []
    )
