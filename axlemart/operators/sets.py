"""Helpers for creating and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_distinct(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables and deduplicate the result, treating nulls as equal."""
    return union_all(tables).distinct()


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job metrics or a code list.

    The result is a local relation, so its size is known and reading it requires no Spark task.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
