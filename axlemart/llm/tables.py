"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from axlemart.operators.joins import lookup
from axlemart.storage.scratch import materialize, temporary_tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Wrap ``temporary_tables`` for a long chain of materialized steps, deleting shuffle files after each step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_tables(spark) as save_result:
            yield save_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest. Null is treated as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def _hash_to_unit_interval(key: str) -> Column:
    """Hash the key to a deterministic value in [0, 1)."""
    return pmod(xxhash64(key), lit(2**52)) / 2**52


def draw_rows(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows from a materialized table with a unique ``key``."""
    return (
        df.filter(_hash_to_unit_interval(key) * df.count() < 2 * size)
        .orderBy(_hash_to_unit_interval(key), key)
        .limit(size)
    )


def bounded_sample(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Materialize a deterministic sample of distinct (``label``, ``text``) pairs for training a classifier.

    Both limits are split evenly across labels. Texts are not truncated, so a label may exceed its byte limit
    by one text. Rows with a null label or empty text are excluded. ``draw`` is the row number within each
    label, in pseudorandom order.
    """
    labelled = labelled.filter(col("label").isNotNull() & (col("text") != "")).select(
        "label", "text"
    )
    label_counts = materialize(
        labelled.groupBy("label").agg(approx_count_distinct("text").alias("texts")),
        "labels",
    )
    num_labels = max(label_counts.count(), 1)
    rows_per_label = max(max_rows // num_labels, 1)
    # Downsample first so that only slightly more texts than needed reach the shuffle.
    downsampled = lookup(labelled, label_counts, ["label"]).filter(
        _hash_to_unit_interval("text") * col("texts") < 1.5 * rows_per_label + 20
    )
    label_window = Window.partitionBy("label").orderBy(
        _hash_to_unit_interval("text"), "text"
    )
    bytes_before = F.sum(octet_length("text")).over(label_window) - octet_length("text")
    sample = (
        downsampled.select("label", "text")
        .distinct()
        .withColumns(
            {"draw": row_number().over(label_window), "bytes_before": bytes_before}
        )
        .filter(
            (col("draw") <= rows_per_label)
            & (col("bytes_before") < max_bytes / num_labels)
        )
    )
    return materialize(sample.drop("bytes_before"), "sample")
