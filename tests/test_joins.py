"""Tests for broadcast and salted shuffle lookup joins, and for the sketch that detects hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from axlemart.operators.joins import (
    lookup,
    null_safe_join,
    sparse_lookup,
    with_group_totals,
)
from axlemart.operators.sketches import frequent_items
from axlemart.operators.tuning import can_broadcast
from tests.support.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS INT) AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(3000).selectExpr("nullif(id, 0) AS key", "-id AS label")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_returns_same_rows_with_and_without_broadcast(
    request, skewed, table, how
):
    expected = null_safe_join(skewed, table, ["key"], how).collect()
    assert can_broadcast(table)
    assert_same_rows(lookup(skewed, table, ["key"], how), expected)
    request.getfixturevalue("as_if_large")
    assert not can_broadcast(table)
    assert_same_rows(lookup(skewed, table, ["key"], how), expected)


def test_lookup_is_null_safe_and_returns_null_for_unmatched_keys(skewed, table):
    labels = {row.id: row.label for row in lookup(skewed, table, ["key"]).collect()}
    assert (len(labels), labels[0], labels[2], labels[5998]) == (6000, -7, 0, None)


def test_salting_distributes_hot_keys_across_partitions(as_if_large, skewed, table):
    partition_counts_df = (
        lookup(skewed, table, ["key"])
        .select("label", spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 6000 / 4


def test_group_totals_match_window_aggregation(as_if_large, skewed):
    expected_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_group_totals(skewed, ["key"], F.sum("id").alias("total")), expected_df
    )


def test_frequent_items_stay_within_error_bounds_when_sketch_overflows(spark):
    item = expr(
        "CASE WHEN id % 10 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 WHEN id % 1000 = 2 THEN -3 ELSE id END"
    )
    estimates = {
        row.item: row
        for row in frequent_items(
            spark.range(200_000), item, min_share=0.01, error=0.002
        ).collect()
    }
    assert estimates.keys() == {-1, -2}
    assert (
        20_000 <= estimates[-1].approx_rows <= 20_400
        and 2000 <= estimates[-2].approx_rows <= 2400
    )
    assert estimates[-1].total_rows == 200_000


@pytest.mark.parametrize("filter_words", [1, 10_000])
def test_key_filter_has_no_false_negatives_at_any_size(
    as_if_large, monkeypatch, skewed, table, filter_words
):
    monkeypatch.setattr("axlemart.operators.joins.MAX_FILTER_WORDS", filter_words)
    df = skewed.withColumn("key", col("key").cast("long"))
    assert_same_rows(
        sparse_lookup(df, table, ["key"]), null_safe_join(df, table, ["key"], "inner")
    )
