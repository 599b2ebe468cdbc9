"""Tests for the cleaning and staging operators on generic, non-vehicle tables."""

from __future__ import annotations

import math

import pytest

from axlemart.operators import cleaning
from axlemart.operators.cleaning import CleaningRules, clean
from axlemart.operators.sets import create_local_table
from axlemart.operators.staging import StageSpec, stage
from axlemart.vehicles.recipe import ECONOMY_RULES, PIPELINE_SPEC
from tests.support.compare import assert_same_rows, collect_rows


def test_deduplicates_after_trimming_and_before_applying_rules(spark):
    raw_df = create_local_table(
        spark,
        [
            ("a", "1"),
            (" a", "1\t"),
            ("A", "1"),
            ("a", "1.0"),
            (None, "nan"),
            ("", None),
        ],
        "name string, size string",
    )
    cleaned_df = clean(raw_df, CleaningRules(upper=("name",), numbers=("size",)))
    assert_same_rows(cleaned_df, [("A", 1.0)] * 3 + [(None, None)])


def test_nonnegative_rule_drops_only_negative_values(spark):
    raw_df = create_local_table(
        spark, [(value,) for value in ("-5", "-inf", "0", "x", "7")], "size string"
    )
    cleaned_df = clean(raw_df, CleaningRules(numbers=("size",), nonnegative=("size",)))
    assert_same_rows(cleaned_df, [(0.0,), (None,), (7.0,)])


def test_skips_rules_for_missing_columns(spark):
    rules = CleaningRules(
        renames={"a": "b"}, upper=("c",), numbers=("d",), nonnegative=("e",)
    )
    assert collect_rows(clean(spark.range(1), rules)) == [(0,)]


def test_clean_handles_arbitrary_schema_and_is_idempotent(spark):
    raw_df = spark.sql("""
        SELECT ' x ' AS ` Odd.Name/1 `, CAST('NaN' AS FLOAT) AS `0`, true AS flag, array(1, NULL) AS list,
               named_struct('Inner', named_struct('Leaf', 'None')) AS Tree, tags
        FROM VALUES (map('a', 1, 'b', 2)), (map('b', 2, 'a', 1)) AS source (tags)
        """)
    cleaned_df = clean(raw_df)
    assert cleaned_df.columns == [
        "odd.name_1",
        "0",
        "flag",
        "list",
        "tree_inner_leaf",
        "tags",
    ]
    assert collect_rows(cleaned_df) == [
        ("x", None, True, "[1,null]", None, '{"a":1,"b":2}')
    ]
    assert collect_rows(clean(cleaned_df)) == collect_rows(cleaned_df)


def test_stringify_nested_sorts_map_keys_recursively(spark):
    raw_df = spark.sql(
        "SELECT array(named_struct('m', map('b', map(2, 0, 1, 0), 'a', NULL)), NULL) AS deep"
    )
    assert collect_rows(cleaning.stringify_nested(raw_df)) == [
        ('[{"m":{"a":null,"b":{"1":0,"2":0}}},null]',)
    ]


@pytest.mark.parametrize(
    "columns",
    ["1 AS `Fuel Type`, 2 AS `fuel-type`", "named_struct('b', 1) AS a, 2 AS a_b"],
)
def test_raises_on_column_name_collision(spark, columns):
    with pytest.raises(ValueError, match="collide"):
        clean(spark.sql(f"SELECT {columns}"))


def test_columns_are_renamed_by_name_or_position_and_selected_in_list_order(spark):
    renamed_df = cleaning.rename_columns(
        spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c"), {0: "first", "c": "last", "z": "y"}
    )
    assert cleaning.select_existing(
        renamed_df, ["last", "y", "first"]
    ).first().asDict() == {"last": 3, "first": 1}


def test_deduplication_compares_columns_excluded_from_output(spark):
    long_text = "x" * 30_000
    df = create_local_table(
        spark, [(1, long_text + suffix) for suffix in "aab"], "id int, text string"
    )
    assert collect_rows(cleaning.drop_repeats(df, keep=["id"])) == [(1,), (1,)]


def test_staging_casts_columns_from_any_source_type(spark):
    spec = StageSpec(
        ("model", "year", "cost"),
        keys=("model",),
        whole_numbers=("year",),
        numbers=("cost",),
        defaults={"cost": 0.0},
    )
    processed_df = create_local_table(
        spark,
        [(500, 2020.0, math.nan), (None, 2020.5, 3.0)],
        "model int, year double, cost double",
    )
    assert_same_rows(stage(processed_df, spec), [("500", 2020, 0.0), (None, None, 3.0)])


def test_staging_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="make, model"):
        stage(spark.range(1), StageSpec(("id", "make", "model")))


def test_rules_are_resolved_by_table_name():
    assert (
        PIPELINE_SPEC.rules_for("fuel_economy")
        == PIPELINE_SPEC.rules_for("fuel_economy_2025")
        == ECONOMY_RULES
    )
    assert PIPELINE_SPEC.rules_for("repairs") == cleaning.GENERIC_RULES
