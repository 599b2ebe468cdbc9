"""Order-dependent operators that avoid moving a whole table or a large group into one task.

Each operator range-partitions the sorted table into evenly sized blocks, processes each block
independently, and propagates a single value across block boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from axlemart.functions.names import ascending, quote
from axlemart.operators.joins import lookup, null_safe_join
from axlemart.operators.tuning import one_task_each
from axlemart.storage.scratch import materialize

_BLOCK_COLUMN = "_block"
_POSITION_COLUMN = "_position"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def sort_nulls_last(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort in ascending order with nulls last. Strings are compared by code point."""
    return df.orderBy(*ascending(order_cols))


def _materialize_sorted_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort and materialize the rows with their block ID and position within the block.

    Range boundaries are sampled and vary between runs, so the result must be materialized before reuse.
    The input partition ID breaks ties, which lets a long run of equal rows span several blocks.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*ascending([*order_cols, "_origin"]))
        .drop("_origin")
        .sortWithinPartitions(*ascending(order_cols))
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        sorted_df.withColumns(
            {_BLOCK_COLUMN: spark_partition_id(), _POSITION_COLUMN: position}
        ),
        "sorted",
    )


def _block_row_offset(blocks: DataFrame) -> Column:
    if len(blocks.inputFiles()) <= 1:
        return lit(0)
    block_sizes = dict(
        blocks.groupBy(_BLOCK_COLUMN).count().collect()
    )  # Only one count per partition
    offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(max(block_sizes))), initial=0
        )
    )
    return get(from_json(lit(json.dumps(offsets)), "array<bigint>"), _BLOCK_COLUMN)


def number_rows(
    df: DataFrame, order_cols: Sequence[str], key_col: str, first: int = 1
) -> DataFrame:
    """Prepend ``key_col``, a gapless bigint row number starting at ``first``, in ascending order with nulls last."""
    blocks = _materialize_sorted_blocks(df, order_cols)
    row_number = col(_POSITION_COLUMN) + _block_row_offset(blocks) + first
    return blocks.select(row_number.alias(key_col), *map(quote, df.columns))


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    step: int,
) -> DataFrame:
    """Add ``output_col`` with ``value_col`` from the group's previous (``step=-1``) or next (``step=1``) row.

    Equivalent to ``lag`` or ``lead``, but scales to groups of any size. ``order_col`` must be unique
    within a group, and neither it nor ``value_col`` may be null.
    """
    blocks = _materialize_sorted_blocks(df, [*keys, order_col])
    boundary_agg = min_by if step > 0 else max_by
    boundary_values = materialize(
        blocks.groupBy(*keys, _BLOCK_COLUMN)
        .agg(boundary_agg(value_col, _POSITION_COLUMN).alias("_edge"))
        .withColumn(
            "_edge",
            lead("_edge", step).over(Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)),
        )
        .filter(col("_edge").isNotNull()),
        "block-edges",
    )
    adjacent_value = lead(value_col, step).over(
        Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(_POSITION_COLUMN)
    )
    windowed_df = one_task_each(blocks, _BLOCK_COLUMN).withColumn(
        output_col, adjacent_value
    )
    return (
        null_safe_join(windowed_df, boundary_values, [*keys, _BLOCK_COLUMN], "left")
        .withColumn(output_col, coalesce(output_col, "_edge"))
        .drop(_BLOCK_COLUMN, _POSITION_COLUMN, "_edge")
    )


def compute_exact_medians(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median of each group, using ``weight_col`` as the frequency of each value.

    If there are two middle values, their mean is returned. Per-block weight totals identify the blocks
    that contain the median, so the row-level running sum is computed only for those blocks.
    """
    blocks = _materialize_sorted_blocks(histogram, [*keys, value_col])
    group_window = Window.partitionBy(*keys)
    # A block or row contains the median if at most half the weight precedes it and at most half follows it.
    cumulative_weight = col("_before") + col("_weight")
    contains_median = (col("_before") * 2 <= col("_total")) & (
        cumulative_weight * 2 >= col("_total")
    )
    median_blocks = materialize(
        blocks.groupBy(*keys, _BLOCK_COLUMN)
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumn("_total", F.sum("_weight").over(group_window))
        .withColumn(
            "_before",
            F.sum("_weight").over(group_window.orderBy(_BLOCK_COLUMN)) - col("_weight"),
        )
        .filter(contains_median),
        "middle-blocks",
    )
    running_sum = F.sum(weight_col).over(
        Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(_POSITION_COLUMN)
    )
    return (
        lookup(blocks, median_blocks, [*keys, _BLOCK_COLUMN], "inner")
        .withColumns(
            {
                "_before": col("_before") + running_sum - col(weight_col),
                "_weight": col(weight_col),
            }
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col))
    )
