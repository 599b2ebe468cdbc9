"""Compute a row-level diff of two star schema releases with independently assigned surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, isnull, struct, when

from axlemart.functions.parsing import is_finite
from axlemart.operators.joins import lookup
from axlemart.operators.profiling import with_table_name
from axlemart.operators.sets import union_all
from axlemart.operators.star import Dimension, Fact
from axlemart.storage.scratch import materialize

# Relative tolerance for comparing measures, since floating-point sums depend on row order.
TOLERANCE = 1e-9

ReleaseReader = Callable[[str], DataFrame]


def diff_star_schemas(
    dimensions: Sequence[Dimension],
    facts: Sequence[Fact],
    read_old: ReleaseReader,
    read_new: ReleaseReader,
) -> DataFrame:
    """Return one row per record in either release, with its ``old_key``, ``new_key`` and ``change_type``.

    Rows are matched on natural keys, so a reassigned surrogate key is not a change. ``change_type`` is ``added``,
    ``removed``, ``same``, or ``changed``, in which case ``changed_columns`` lists the measures that differ.
    """
    diffs = {}
    for dimension in dimensions:
        diff_df = _diff_rows(
            read_old(dimension.name),
            read_new(dimension.name),
            dimension.key,
            dimension.columns,
            [],
        )
        diffs[dimension] = materialize(diff_df, "matched-members")
    for fact in facts:
        measures = [measure.name for measure in fact.measures]
        remapped_df = _remap_foreign_keys(read_old(fact.name), fact, diffs)
        diffs[fact] = _diff_rows(
            remapped_df, read_new(fact.name), fact.key, fact.grain, measures
        )
    return union_all(
        with_table_name(table.name, diff_df) for table, diff_df in diffs.items()
    )


def _remap_foreign_keys(
    old_df: DataFrame, fact: Fact, diffs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Remap old fact rows to the new foreign keys. Removed members get a negative key, which never matches."""
    df = old_df
    for dimension in fact.dimensions:
        key_mapping = diffs[dimension].filter("old_key IS NOT NULL")
        key_mapping = key_mapping.selectExpr(
            f"old_key AS {dimension.key}", "coalesce(new_key, -old_key) AS _next"
        )
        df = lookup(df, key_mapping, [dimension.key], like=old_df)
        df = df.drop(dimension.key).withColumnRenamed("_next", dimension.key)
    return df


def _diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key_col: str,
    join_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    def prepare_join_side(df: DataFrame, prefix: str) -> DataFrame:
        measure_cols = [col(name).alias(f"{prefix}_{name}") for name in measures]
        return df.select(
            struct(*join_keys).alias("identity"),
            col(key_col).alias(f"{prefix}_key"),
            *measure_cols,
        )

    differing_measures = concat_ws(
        ",",
        *[
            when(~_values_match(f"old_{name}", f"new_{name}"), name)
            for name in measures
        ],
    )
    change_type = (
        when(isnull("old_key"), "added")
        .when(isnull("new_key"), "removed")
        .when(differing_measures != "", "changed")
        .otherwise("same")
    )
    joined_df = prepare_join_side(old_df, "old").join(
        prepare_join_side(new_df, "new"), "identity", "full"
    )
    changed_columns = when(change_type == "changed", differing_measures).alias(
        "changed_columns"
    )
    return joined_df.select(
        "old_key", "new_key", change_type.alias("change_type"), changed_columns
    )


def _values_match(a: str, b: str) -> Column:
    within_tolerance = F.abs(col(a) - col(b)) <= TOLERANCE * greatest(
        F.abs(a), F.abs(b)
    )
    return col(a).eqNullSafe(col(b)) | (
        is_finite(a) & is_finite(b) & within_tolerance
    ).eqNullSafe(True)
