"""Top-k row selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so each task shuffles
    at most ``k`` rows per group, regardless of group size.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    return ranked_df.filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_key(df, keys, order_cols, 1, "_rank").drop("_rank")
