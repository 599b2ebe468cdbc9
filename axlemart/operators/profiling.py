"""Schema-agnostic data profiling. Profiles are returned as DataFrames so they can be stored and compared."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_distinct,
    expr,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    sha2,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from axlemart.functions.names import ascending, quote
from axlemart.functions.nested import row_digest
from axlemart.functions.parsing import is_finite
from axlemart.functions.text import cleaned
from axlemart.operators.cleaning import flatten, get_columns_of_type, nans_as_nulls
from axlemart.operators.ordering import compute_exact_medians
from axlemart.operators.sets import create_local_table, union_all
from axlemart.operators.star import total
from axlemart.storage.scratch import materialize

TOP_NULL_COLUMNS = 10
COLUMN_KEYS = ["table_name", "column_name"]


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns, so the result is independent of storage order."""
    return df.orderBy(*ascending(df.columns)).limit(num_rows)


def shape(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``, counting each struct leaf field as a column."""
    return df.agg(
        F.count("*").alias("row_count"),
        lit(len(flatten(df).columns)).alias("column_count"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one profile row per leaf column, computed in a single scan without a shuffle.

    ``missing_count`` counts nulls and NaNs, but not blank strings. ``missing_rank`` ranks the ten columns
    with the most missing values, breaking ties by column position, and is null for the rest.
    """
    flat_df = nans_as_nulls(flatten(df))
    non_null_counts = array(*[F.count(quote(name)) for name in flat_df.columns])
    return _unpivot_counts(
        flat_df.agg(non_null_counts.alias("filled"), F.count("*").alias("row_count")),
        flat_df.schema,
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return the ``column_profile`` output plus ``duplicate_rows`` (total rows minus distinct rows).

    Uses a single scan. Only a digest and a null mask are shuffled for each row.
    """
    flat_df = nans_as_nulls(flatten(df))
    null_mask = concat(
        *[expr(f"IF({quote(name)} IS NULL, '-', 'x')") for name in flat_df.columns]
    )
    non_null_counts = [
        total(expr(f"IF(substr(marks, {index + 1}, 1) = 'x', count, 0)"))
        for index in range(len(flat_df.columns))
    ]
    counts = (
        flat_df.select(
            row_digest(flat_df.schema).alias("digest"), null_mask.alias("marks")
        )
        .groupBy("digest", "marks")
        .count()
        .agg(
            array(*non_null_counts).alias("filled"),
            total("count").alias("row_count"),
            total(col("count") - 1).alias("duplicate_rows"),
        )
    )
    return _unpivot_counts(counts, flat_df.schema, "duplicate_rows")


def _unpivot_counts(
    counts: DataFrame, schema: StructType, *extra_cols: str
) -> DataFrame:
    """Unpivot a single row containing ``row_count`` and the ``filled`` array into one row per column."""
    sorted_counts = expr(
        "array_sort(transform(filled, (n, i) -> struct(n AS filled, i AS index)))"
    )
    data_types = [field.dataType.simpleString() for field in schema.fields]
    return counts.select("*", posexplode(sorted_counts).alias("place", "entry")).select(
        get(lit(schema.names), "entry.index").alias("column_name"),
        (col("entry.index") + 1).alias("ordinal"),
        get(lit(data_types), "entry.index").alias("data_type"),
        (col("row_count") - col("entry.filled")).alias("missing_count"),
        col("entry.filled").alias("filled_count"),
        when(col("place") < TOP_NULL_COLUMNS, col("place") + 1).alias("missing_rank"),
        "row_count",
        lit(len(schema)).alias("column_count"),
        *extra_cols,
    )


def with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    """Prepend a ``table_name`` column."""
    return df.select(lit(table_name).alias("table_name"), "*")


def _unpivot_tables(
    tables: Mapping[str, DataFrame],
    columns_by_table: Mapping[str, Sequence[str]],
    sql_type: str,
) -> DataFrame:
    """Unpivot the given columns into rows of ``table_name``, ``column_name`` and ``value``."""

    def to_name_value_struct(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            expr(f"CAST({quote(name)} AS {sql_type}) AS value"),
        )

    return union_all(
        with_table_name(
            table_name,
            tables[table_name].select(inline(array(*map(to_name_value_struct, names)))),
        )
        for table_name, names in columns_by_table.items()
    )


def _fill_missing_column_stats(
    columns_by_table: Mapping[str, Sequence[str]], stats: DataFrame
) -> DataFrame:
    """Add a row of null statistics for each column missing from ``stats``."""
    rows = [
        (table_name, name)
        for table_name, names in columns_by_table.items()
        for name in names
    ]
    all_columns_df = create_local_table(
        stats.sparkSession, rows, "table_name string, column_name string"
    )
    return all_columns_df.join(stats, COLUMN_KEYS, "left")


def _columns_of_type(
    tables: Mapping[str, DataFrame], data_type: type
) -> dict[str, list[str]]:
    return {
        name: columns
        for name, df in tables.items()
        if (columns := get_columns_of_type(df, data_type))
    }


def compute_numeric_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, min, max, mean, sample standard deviation and exact median of each numeric column.

    Only finite values are included. The tables are scanned once to build a histogram of distinct values,
    from which all statistics are derived.
    """
    columns_by_table = _columns_of_type(tables, NumericType)
    finite_values = _unpivot_tables(tables, columns_by_table, "DOUBLE").filter(
        is_finite("value")
    )
    histogram = materialize(
        finite_values.groupBy(*COLUMN_KEYS, "value").count(), "histogram"
    )
    medians = materialize(
        compute_exact_medians(histogram, COLUMN_KEYS, "value", "count", "median_value"),
        "medians",
    )

    # Compute moments around the median rather than zero to avoid catastrophic cancellation.
    offset = col("value") - col("median_value")
    count = F.sum("count")
    mean_offset = F.sum(offset * col("count")) / count
    sum_of_squares = (
        F.sum(offset * offset * col("count")) - count * mean_offset * mean_offset
    )
    stats = (
        histogram.join(
            broadcast(medians), COLUMN_KEYS
        )  # Safe to broadcast: one row per column
        .groupBy(*COLUMN_KEYS)
        .agg(
            count.alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.sum(col("value") * col("count")) / count).alias("mean_value"),
            sqrt(try_divide(sum_of_squares, count - 1)).alias("std_dev"),
            F.min("median_value").alias("median_value"),
        )
    )
    return _fill_missing_column_stats(columns_by_table, stats).fillna(
        0, ["value_count"]
    )


def _hash_long_text(name: str) -> Column:
    """Replace long strings with their SHA-256 digest. Unhashed strings are too short to collide with a digest."""
    return when(octet_length(name) < 64, col(name)).otherwise(sha2(name, 256))


def measure_cleaning_impact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values cleaning nulls, strips or preserves per string column, and distinct values before and after."""
    columns_by_table = _columns_of_type(tables, StringType)
    raw_value = col("raw")
    cleaned_value = col("result")
    row_count = col("count")
    value_counts = (
        _unpivot_tables(tables, columns_by_table, "STRING")
        .withColumns({"result": cleaned("value"), "raw": _hash_long_text("value")})
        .withColumn(
            "result",
            when(cleaned_value == col("value"), raw_value).otherwise(
                _hash_long_text("result")
            ),
        )
        .groupBy(*COLUMN_KEYS, "raw", "result")
        .count()
    )
    stats = value_counts.groupBy(*COLUMN_KEYS).agg(
        F.sum(when(raw_value.isNull(), row_count)).alias("already_null"),
        F.sum(when(raw_value.isNotNull() & cleaned_value.isNull(), row_count)).alias(
            "nulled"
        ),
        F.sum(when(raw_value != cleaned_value, row_count)).alias("stripped"),
        F.sum(when(raw_value == cleaned_value, row_count)).alias("unchanged"),
        F.count(raw_value).alias("distinct_before"),
        count_distinct(cleaned_value).alias("distinct_after"),
    )
    return _fill_missing_column_stats(columns_by_table, stats).fillna(0)
