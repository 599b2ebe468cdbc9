"""Build small DataFrames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.odd_data import SCHEMAS


def create_raw_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    schema = SCHEMAS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema),
        from_arrow_schema(schema, prefer_timestamp_ntz=True),
    )


def complaint(record_id: int, **values) -> dict:
    """Build a raw brake complaint for a default vehicle, with field overrides from ``values``."""
    defaults = {
        "make": "Velmora",
        "model": "Tarn",
        "model_year": "2019",
        "component": "Brakes",
        "state": "QA",
    }
    return {
        "record_id": record_id,
        "complaint_id": record_id,
        "date_received": "20240110",
        **defaults,
        **values,
    }
