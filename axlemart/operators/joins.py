"""Null-safe equi-joins that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from axlemart.functions.names import column, quote, unused_name
from axlemart.operators.sketches import frequent_items
from axlemart.operators.tuning import can_broadcast, get_shuffle_partitions
from axlemart.storage.scratch import materialize

# Keys with at least this fraction of the rows are salted. Adaptive query execution handles the remaining skew.
HOT_KEY_FRACTION = 0.005

# Bloom filter sizing: keys per 64-bit word, and a cap on the word count to bound the broadcast size.
BLOOM_KEYS_PER_WORD = 5
MAX_FILTER_WORDS = 1 << 22


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's key columns."""
    key_aliases = {
        name: unused_name(f"_right_{index}", left, right)
        for index, name in enumerate(on)
    }
    condition = expr(
        " AND ".join(
            f"{quote(name)} <=> {alias}" for name, alias in key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not occur in ``other``."""
    return null_safe_join(df, other.select(*map(quote, on)), on, "left_anti")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a materialized ``lookup_df`` that has one or a few rows per key.

    ``lookup_df`` is broadcast if it is within the broadcast threshold. Otherwise, one pass over ``df`` detects
    hot keys. Each is salted in proportion to its frequency, and only the lookup rows for those keys are
    replicated. If ``df`` is expensive to compute, that pass can read ``like``, a materialized table with a
    similar key distribution. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if can_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), on, how)
    key_hash = xxhash64(*map(quote, on))
    salt_col = unused_name("_salt", df, lookup_df)
    num_buckets = _salt_buckets_per_key(df if like is None else like, key_hash)
    # The partition ID spreads out duplicate rows. A retried task gets the same rows, so its salts are the same.
    row_hash = xxhash64(spark_partition_id(), *map(quote, df.columns))
    salted_df = df.withColumn(salt_col, pmod(row_hash, num_buckets).cast("int"))
    # Hashes depend on the data type, so cast the lookup keys to the left side's types.
    left_types = dict(df.dtypes)
    mismatched_keys = [
        name
        for name, sql_type in lookup_df.dtypes
        if name in on and sql_type != left_types[name]
    ]
    aligned_lookup = lookup_df.withColumns(
        {name: column(name).cast(left_types[name]) for name in mismatched_keys}
    )
    salted_lookup = aligned_lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return null_safe_join(
        salted_df, salted_lookup.hint("merge"), [*on, salt_col], how
    ).drop(salt_col)


def sparse_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner ``lookup`` optimized for a low match rate. Join key types must be the same on both sides.

    If ``lookup_df`` cannot be broadcast, a Bloom filter of its keys drops unmatched rows before the shuffle.
    The filter size is capped, so very large key sets cause more false positives, but never false negatives.
    """
    if can_broadcast(lookup_df):
        return lookup(df, lookup_df, on, "inner")
    candidates, _ = split_by_bloom_filter(df, lookup_df, on, MAX_FILTER_WORDS)
    return lookup(candidates, lookup_df, on, "inner", like)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against a materialized ``lookup_df``.

    Broadcasts a Bloom filter of at most ``max_words`` words regardless of table size, so ``df`` is not shuffled.
    """
    key_hash = f"xxhash64({', '.join(map(quote, on))})"
    word_index = f"pmod({key_hash}, {min(1 + lookup_df.count() // BLOOM_KEYS_PER_WORD, max_words)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (46, 52, 58)
    )
    word_col = unused_name("_word", df)
    bits_col = unused_name("_bits", df)
    bloom = broadcast(
        lookup_df.groupBy(expr(f"{word_index} AS {word_col}")).agg(
            expr(f"bit_or({mask}) AS {bits_col}")
        )
    )
    may_match = expr(f"{word_index} = {word_col} AND ({mask}) & ~{bits_col} = 0")
    return df.join(bloom, may_match, "left_semi"), df.join(
        bloom, may_match, "left_anti"
    )


def _salt_buckets_per_key(df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salt buckets per key, sizing each to about a quarter of an average partition."""
    num_partitions = get_shuffle_partitions(df)
    hot_keys = frequent_items(
        df, key_hash, HOT_KEY_FRACTION, HOT_KEY_FRACTION / 2
    ).collect()  # at most 2 / HOT_KEY_FRACTION rows
    if not hot_keys:
        return lit(1)
    entries = ", ".join(
        f"{item}L, {math.ceil(4 * num_partitions * count / total)}"
        for item, count, total in hot_keys
    )
    return coalesce(try_element_at(expr(f"map({entries})"), key_hash), lit(1))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never moves a whole group into one task.

    ``df`` is read more than once, so it should be materialized or cheap to recompute.
    """
    return lookup(
        df, materialize(df.groupBy(*keys).agg(*aggregates), "group-totals"), keys
    )
