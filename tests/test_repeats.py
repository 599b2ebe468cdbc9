"""Tests that the cleaning stage shuffles only candidate duplicates. All records are synthetic."""

from __future__ import annotations

import math
from unittest import mock

import pytest

from axlemart.operators import cleaning
from axlemart.operators.sets import create_local_table
from axlemart.plans import stages
from axlemart.plans.recipe import get_processed_table_name
from axlemart.storage.layer import Layer
from axlemart.vehicles.recipe import ECONOMY, ECONOMY_RULES, PIPELINE_SPEC
from tests.support.compare import collect_rows

SCHEMA = "id bigint, make string, comb08 string, co2 double, `tank.size` float, _hash int, count array<int>"
BASELINE_ROWS = [(key, "Velmora", "30", 250.0, 40.0, 1, [1]) for key in range(100, 200)]
EDGE_CASE_ROWS = [
    (1, "Tarn", "20", 1.0, 1.0, 1, [1, None]),
    (1, " Tarn\t", "20", 1.0, 1.0, 1, [1, None]),
    (1, "TARN", "20", 1.0, 1.0, 1, [1, None]),
    (1, "Tarn", "20", 1.0, 1.0, 1, [None, 1]),
    (2, "nan", "", math.nan, None, 1, []),
    (2, None, None, None, math.nan, 1, []),
    (3, "Tarn", "20", 0.0, -0.0, 1, None),
    (3, "Tarn", "20", -0.0, 0.0, 1, None),
    (4, "Tarn", "20", -0.0, -0.0, 1, None),
    (5, "Tarn", "-1", math.inf, 1.0, 1, None),
    *[(6, "Tarn", "-1", 1.0, 1.0, 1, None)] * 3,
    *[(None,) * 7] * 2,
    (None, "Tarn", None, None, None, None, None),
]


@pytest.fixture
def clean_stage(spark, tmp_path, as_if_large):
    """Return a function that cleans a table and reports its summary counts and the number of rows fully compared.

    It also asserts that the written output exactly matches full-table deduplication, including signed zeros.
    """

    def run_stage(df) -> tuple[tuple, int]:
        raw = Layer(spark, str(tmp_path / "raw"))
        processed = Layer(spark, str(tmp_path / "processed"))
        expected_df = cleaning.clean(
            raw.write(ECONOMY, df.repartition(3)), ECONOMY_RULES
        )
        compared_counts = []
        original_drop_repeats = cleaning.drop_repeats

        def drop_repeats_spy(candidates_df):
            compared_counts.append(candidates_df.count())
            return original_drop_repeats(candidates_df)

        with mock.patch.object(cleaning, "drop_repeats", drop_repeats_spy):
            (summary,) = collect_rows(stages.clean(raw, processed, PIPELINE_SPEC))
        written_df = processed.read(get_processed_table_name(ECONOMY))
        assert written_df.dtypes == expected_df.dtypes
        assert sorted(map(repr, collect_rows(written_df))) == sorted(
            map(repr, collect_rows(expected_df))
        )
        return summary[2:], sum(compared_counts)

    return run_stage


def numbered(spark, row_count: int, different: int, key: str = "id"):
    """Generate ``row_count`` rows by cycling through ``different`` distinct records."""
    ids_df = spark.range(row_count).selectExpr(f"id % {different} AS id")
    return ids_df.selectExpr(f"{key} AS id", "concat('model ', id) AS model")


def test_unique_rows_skip_shuffle(spark, clean_stage):
    counts, compared_count = clean_stage(numbered(spark, 10_200, different=10_000))
    assert counts == (10_200, 200, 0, 10_000)
    assert 400 <= compared_count < 1000


def test_table_without_duplicates_is_not_shuffled(spark, clean_stage):
    assert clean_stage(create_local_table(spark, BASELINE_ROWS, SCHEMA)) == (
        (100, 0, 0, 100),
        0,
    )


def test_deduplicates_nulls_shared_ids_and_edge_cases_after_cleaning(
    spark, clean_stage
):
    counts, compared_count = clean_stage(
        create_local_table(spark, BASELINE_ROWS + EDGE_CASE_ROWS, SCHEMA)
    )
    assert counts == (116, 6, 2, 108)
    assert compared_count < 30


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_keeps_distinct_rows_with_same_id(spark, clean_stage, hot):
    counts, compared_count = clean_stage(
        numbered(spark, 1010, different=1000, key=f"IF(id % 5 = 0, {hot}, id)")
    )
    assert counts == (1010, 10, 0, 1000)
    assert compared_count < 300


@pytest.mark.parametrize(
    ("rows", "key"),
    [(1010, "string(id)"), (1010, "id % 3"), (2000, "id")],
    ids=["text only", "few ids", "all twice"],
)
def test_falls_back_to_full_deduplication_when_prefilter_is_ineffective(
    spark, clean_stage, rows, key
):
    assert clean_stage(numbered(spark, rows, different=1000, key=key)) == (
        (rows, rows - 1000, 0, 1000),
        rows,
    )


@pytest.mark.parametrize("bound", ["FILTER_WORDS", "MAX_SHARED_HASHES"])
def test_removes_all_duplicates_when_filter_capacity_is_exceeded(
    spark, clean_stage, monkeypatch, bound
):
    monkeypatch.setattr(f"axlemart.operators.repeats.{bound}", 1)
    assert clean_stage(numbered(spark, 11_000, different=10_000)) == (
        (11_000, 1000, 0, 10_000),
        11_000,
    )


def test_empty_input_produces_empty_output(spark, clean_stage):
    assert clean_stage(create_local_table(spark, [], SCHEMA)) == ((0, 0, 0, 0), 0)
