"""Fixed-size sketches of whole tables, computed in a single pass.

Sketches are merged in two stages, so no task receives a sketch from every input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from axlemart.functions.names import quote

MERGE_GROUPS = 256

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )


def distinct_sketch(name: str) -> Column:
    """Aggregate a column's non-null values, including empty strings, into a HyperLogLog sketch."""
    quoted_name = quote(name)
    return expr(
        f"hll_sketch_agg(IF({quoted_name} IS NULL, NULL, xxhash64({quoted_name})), {HLL_PRECISION})"
    )


def estimate_column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count (``filled_count``) and estimated ``approx_distinct`` per ``column_name``."""
    partial_sketches = _group_for_merge(df).agg(
        array(*[count(quote(name)) for name in columns]).alias("filled"),
        array(*[distinct_sketch(name) for name in columns]).alias("sketches"),
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            expr(f"coalesce(sum(filled[{index}]), 0) AS filled_count"),
            expr(
                f"hll_sketch_estimate(hll_union_agg(sketches[{index}], true)) AS approx_distinct"
            ),
        )
        for index, name in enumerate(columns)
    ]
    return partial_sketches.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def frequent_items(
    df: DataFrame, item: Column, min_share: float, error: float
) -> DataFrame:
    """Find the items whose estimated share of the rows is at least ``min_share``.

    Returns ``item``, ``approx_rows`` and the exact ``total_rows``. Counts are never underestimated, and are
    overestimated by at most ``error`` times the total, so there are no false negatives.
    """
    max_items_tracked = int(3.5 / error)
    top_k = int(1 / (min_share - error)) + 1
    partial_sketches = _group_for_merge(df.select(item.alias("item"))).agg(
        expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        count("*").alias("row_count"),
    )
    # Group by a constant so empty input yields no rows. A global aggregate would fail on the missing sketch.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("row_count").alias("total_rows"),
    )
    return (
        merged_sketch.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows"
        )
        .filter(col("count") / col("total_rows") >= min_share)
        .select("item", col("count").alias("approx_rows"), "total_rows")
    )
