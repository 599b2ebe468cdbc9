"""Apply a Python function to each file on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import axlemart

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(axlemart)

# Keep batches small, because one output row may contain an entire block of records.
ROWS_PER_BATCH = 64


def flat_map_files(
    files: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row of ``files`` and flatten the results. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for file in batch.to_pylist()
            for result in func(file)
        )
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(process_batches, schema)
