"""Tests for row numbering, lag/lead values and medians on groups that span many partitions."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, input_file_name, lead, lit

from axlemart.operators.ordering import (
    compute_exact_medians,
    number_rows,
    sort_nulls_last,
    with_adjacent_value,
)
from axlemart.operators.sets import create_local_table
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SORTED_VALUES = ["", "B", "a", "é", "Ｚ", "🚗", None]


def test_strings_sort_by_code_point_with_nulls_last(spark):
    names_df = create_local_table(
        spark, [(name,) for name in reversed(SORTED_VALUES)], "name string"
    )
    assert [
        name for (name,) in sort_nulls_last(names_df, ["name"]).collect()
    ] == SORTED_VALUES


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_and_ordered_under_any_partitioning(
    spark, partitions
):
    sorted_rows = [
        (name, size)
        for name in SORTED_VALUES
        for size in [*range(40), *[40] * 60, None]
    ]
    shuffled_df = create_local_table(
        spark,
        random.Random(0).sample(sorted_rows, len(sorted_rows)),
        "name string, size int",
    )
    numbered_df = number_rows(
        shuffled_df.repartition(partitions), ["name", "size"], "key", first=5
    )
    assert numbered_df.dtypes[0] == ("key", "bigint")
    assert_same_rows(
        numbered_df, [(key, *row) for key, row in enumerate(sorted_rows, 5)]
    )


def test_row_numbering_distributes_identical_rows_across_tasks(spark):
    numbered_df = number_rows(
        spark.range(0, 16_000, numPartitions=16).select(lit("same").alias("name")),
        ["name"],
        "key",
    )
    assert numbered_df.agg(
        count_distinct("key"), F.min("key"), F.max("key")
    ).first() == (16_000, 1, 16_000)
    rows_per_file_df = (
        numbered_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= 4000


@pytest.mark.parametrize("step", [-1, 1])
def test_adjacent_values_match_window_lag_and_lead(spark, step):
    df = spark.range(900).selectExpr(
        "IF(id % 3 > 0, NULL, id % 50) AS group", "id AS time", "id * 7 % 11 AS value"
    )
    expected_df = df.withColumn(
        "other", lead("value", step).over(Window.partitionBy("group").orderBy("time"))
    )
    assert_same_rows(
        with_adjacent_value(df, ["group"], "time", "value", "other", step), expected_df
    )


def test_medians_are_exact(spark):
    rng = random.Random(0)
    histogram = [
        (size, rng.gauss(0, 1), rng.choice([1, 1, 1, 2, 30]))
        for size in [*range(1, 30), 900]
        for _ in range(size)
    ]
    histogram += [(0, float(value), 1) for value in range(1000)]
    values_by_group = {}
    for group, value, weight in histogram:
        values_by_group.setdefault(group, []).extend([value] * weight)
    medians_df = compute_exact_medians(
        create_local_table(spark, histogram, "group int, value double, weight bigint"),
        ["group"],
        "value",
        "weight",
        "median",
    )
    assert_same_rows(
        medians_df,
        [
            (group, statistics.median(values))
            for group, values in values_by_group.items()
        ],
    )
