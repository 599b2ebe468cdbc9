"""Read and write RFC 4180 CSV, compatible with spreadsheets and reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Override Spark's defaults, which trim values, escape with a backslash and auto-detect the line ending.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, each with a header. Nulls and empty strings both become empty fields."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``. Only empty fields are parsed as null."""
    # If unset, charToEscapeQuoteEscaping is NUL, so the parser drops NUL characters next to a quote.
    reader = spark.read.options(
        **_CSV_OPTIONS, charToEscapeQuoteEscaping='"', multiLine=True, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
