"""Performance tuning helpers that change a DataFrame's execution plan without changing its data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

# Spark does not split a file scan into partitions smaller than this.
_MIN_SCAN_TASK_BYTES = 4 << 20
_MIN_USEFUL_TASK_BYTES = 512 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes, so it is reliable for materialized tables."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether a stored table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def one_task_each(df: DataFrame, block: str) -> DataFrame:
    """Assign each block to its own partition by ID. Hash partitioning would cause collisions."""
    return df.repartitionById(get_shuffle_partitions(df), block)


def repartition_for_fan_out(df: DataFrame) -> DataFrame:
    """Spread rows across all shuffle partitions before a fan-out, since Spark sizes tasks by their input."""
    return df.repartition(get_shuffle_partitions(df))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a materialized table for more parallelism if its scan would use under half the cores."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_USEFUL_TASK_BYTES,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * (1 + size_bytes // _MIN_SCAN_TASK_BYTES)
        else df
    )


def add_optimizer_barrier(df: DataFrame, label: str) -> DataFrame:
    """Block predicate pushdown so downstream filters and joins do not recompute these columns.

    The optimizer pushes a predicate below a projection by inlining the projected expressions. For parsed
    strings this repeats the parsing, and file scans cannot use such predicates anyway. An observed metric
    (here the row count) blocks the pushdown while still allowing column pruning.
    """
    return df.observe(f"{label}-{uuid.uuid4().hex[:8]}", count("*").alias("rows"))
