"""Identify raw rows that cannot be duplicates, so they can skip the deduplication shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr, xxhash64
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from axlemart.functions.names import quote, unused_name
from axlemart.operators.cleaning import get_columns_of_type, nans_as_nulls
from axlemart.operators.joins import split_by_bloom_filter
from axlemart.storage.scratch import materialize

# IDs, measures and timestamps distinguish most rows. They are cheap to read, and cleaning changes only their NaNs.
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# The Bloom filter uses at most 8 MiB. At MAX_SHARED_HASHES entries, its false positive rate is about 20%.
FILTER_WORDS = 1 << 20
MAX_SHARED_HASHES = 20 * FILTER_WORDS


def split_by_duplicate_candidacy(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into rows guaranteed to be unique after cleaning and duplicate candidates.

    A row is unique if no other row shares the hash of its fixed-width columns. Only the hashes are shuffled,
    and each output rescans the table. All rows are returned as candidates when splitting is not worthwhile:
    there are no fixed-width columns, at least half the rows have a non-unique hash, or the shared hashes
    would exceed the Bloom filter's capacity.
    """
    hash_input_cols = get_columns_of_type(raw_df, *_FIXED_WIDTH_TYPES)
    if not hash_input_cols:
        return raw_df.limit(0), raw_df
    hash_col = unused_name("_hash", raw_df)
    observation = Observation()
    hashed_df = nans_as_nulls(raw_df).withColumn(
        hash_col, xxhash64(*map(quote, hash_input_cols))
    )
    hash_counts = hashed_df.groupBy(hash_col).agg(count("*").alias("uses"))
    hash_counts = hash_counts.observe(
        observation,
        expr("coalesce(sum(uses), 0) AS rows"),
        expr("count_if(uses = 1) AS singles"),
        expr("count_if(uses > 1) AS shared"),
    )
    shared_hashes = materialize(
        hash_counts.filter("uses > 1").select(hash_col), "shared-hashes"
    )
    metrics = observation.get
    if (
        2 * metrics["singles"] <= metrics["rows"]
        or metrics["shared"] > MAX_SHARED_HASHES
    ):
        return raw_df.limit(0), raw_df
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, shared_hashes, [hash_col], FILTER_WORDS
    )
    return unique_df.drop(hash_col), candidates_df.drop(hash_col)
