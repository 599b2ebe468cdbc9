"""Shared model utilities: the holdout split and categorical feature encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, transform, xxhash64

HOLD_OUT_EVERY = 5


def held_out(id_column: str) -> Column:
    """Return true for the fifth of ids excluded from training. Rows with the same id fall in the same split."""
    return col(id_column) % HOLD_OUT_EVERY == 0


def category(name: str, *values: Column | str) -> Column:
    """Build a token such as ``drive=FRONT``, from the column ``name`` by default. Null is its own category."""
    return concat_ws("=", lit(name), *(values or [name]))


def encode(df: DataFrame, numeric_cols: Sequence[str], num_buckets: int) -> DataFrame:
    """Add ``features``: the ``categories`` tokens hashed into ``num_buckets``, followed by ``numeric_cols``.

    Feature hashing keeps every category regardless of cardinality. Categories that collide share a weight.
    """
    hashed = df.withColumn(
        "hashes", transform("categories", lambda token: xxhash64(token))
    )
    encoded = HashingTF(
        inputCol="hashes", outputCol="indicators", numFeatures=num_buckets
    ).transform(hashed)
    if not numeric_cols:
        return encoded.withColumnRenamed("indicators", "features")
    assembled = VectorAssembler(
        inputCols=["indicators", *numeric_cols], outputCol="features"
    ).transform(encoded)
    # VectorAssembler names every bucket in the column metadata, which would be shipped with every downstream task.
    return assembled.withMetadata(
        "features", {"ml_attr": {"num_attrs": num_buckets + len(numeric_cols)}}
    )


def feature_index(token: Column | str, num_buckets: int) -> Column:
    """Return the feature vector index that ``encode`` assigns to a token."""
    return pmod(F.hash(xxhash64(token)), lit(num_buckets))
