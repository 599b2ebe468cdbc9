"""Strategies for merging a batch into a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from axlemart.incremental.keyed import KeyedTable
from axlemart.operators.joins import lookup, null_safe_join, anti_join
from axlemart.operators.ordering import number_rows
from axlemart.operators.ranking import first_per_key
from axlemart.operators.star import Dimension, members
from axlemart.storage.scratch import materialize


def merge_versions(
    table: KeyedTable, batch_id: int, versions_df: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Rank the existing and incoming versions of each key by ``order_by`` and upsert the first.

    Returns the candidate versions, including every version that was inserted or replaced.
    """
    incoming_df = first_per_key(versions_df, table.keys, order_by)
    existing_df = table.read(before=batch_id)
    if existing_df is None:
        return table.upsert(batch_id, incoming_df)
    incoming_df = materialize(incoming_df, "incoming")
    candidates_df = incoming_df.unionByName(
        null_safe_join(existing_df, incoming_df, table.keys, "left_semi")
    )
    table.upsert(batch_id, first_per_key(candidates_df, table.keys, order_by))
    return candidates_df


def recompute_groups(
    table: KeyedTable,
    batch_id: int,
    affected_df: DataFrame,
    source_df: DataFrame,
    aggregate_func: Callable[[DataFrame], DataFrame],
) -> None:
    """Re-aggregate ``source_df`` for the groups in ``affected_df``, deleting groups with no result.

    Unlike subtracting retracted values, this accumulates no rounding error and works for any aggregate.
    """
    if table.read(before=batch_id) is None:
        table.upsert(batch_id, aggregate_func(source_df))
        return
    groups_df = materialize(
        affected_df.select(*table.keys).distinct(), "touched-groups"
    )
    table.upsert(
        batch_id,
        aggregate_func(lookup(source_df, groups_df, table.keys, "left_semi")),
        replacing=groups_df,
    )


def extend_dimension(
    table: KeyedTable,
    load_number: int,
    dimension: Dimension,
    source_dfs: Iterable[DataFrame],
) -> None:
    """Append new dimension members with surrogate keys above the current maximum, preserving existing keys."""
    new_members_df = members(dimension, source_dfs)
    max_key = 0
    if (existing_df := table.read(before=load_number)) is not None:
        new_members_df = anti_join(new_members_df, existing_df, dimension.columns)
        max_key = existing_df.agg(F.max(dimension.key)).first()[0] or 0
    keyed_df = number_rows(
        new_members_df, dimension.columns, dimension.key, first=max_key + 1
    )
    table.upsert(load_number, keyed_df.withColumn("load_number", lit(load_number)))
