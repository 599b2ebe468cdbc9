"""Canonical serialization and hashing for comparing nested values and entire rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from axlemart.functions.names import quote

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
FLOAT_TYPES = (FloatType, DoubleType)


def _sort_maps_sql(expr: str, data_type: DataType) -> str:
    if "map<" not in data_type.simpleString():
        return expr
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item -> {_sort_maps_sql('item', data_type.elementType)})"
    if isinstance(data_type, MapType):
        map_sql = f"transform_values({expr}, (key, item) -> {_sort_maps_sql('item', data_type.valueType)})"
        key_comparator = "(a, b) -> IF(a.key < b.key, -1, IF(a.key > b.key, 1, 0))"
        return f"map_from_entries(array_sort(map_entries({map_sql}), {key_comparator}))"
    fields_sql = ", ".join(
        f"{_sort_maps_sql(f'{expr}.{quote(field.name)}', field.dataType)} AS {quote(field.name)}"
        for field in data_type.fields
    )
    return f"IF({expr} IS NULL, NULL, struct({fields_sql}))"


def _json_sql(field: StructField) -> str:
    return f"to_json({_sort_maps_sql(quote(field.name), field.dataType)})"


def to_canonical_json(field: StructField) -> Column:
    """Serialize a nested column to compact JSON, sorting map keys so equal values produce equal strings."""
    return F.expr(_json_sql(field))


def _text_sql(field: StructField) -> str:
    expr = quote(field.name)
    if isinstance(field.dataType, StringType):
        return expr
    if isinstance(field.dataType, NESTED_TYPES):
        return _json_sql(field)
    if isinstance(field.dataType, FLOAT_TYPES):
        expr = f"{expr} + 0"  # Normalize -0.0, which equals 0.0 but casts to a different string
    elif isinstance(field.dataType, TimestampType):
        expr = f"unix_micros({expr})"  # Local times are ambiguous when daylight saving time ends
    return f"CAST({expr} AS STRING)"


def row_digest(schema: StructType) -> Column:
    """Hash all columns into an untruncated 32-byte SHA-256 digest, regardless of row width.

    The null marker and field delimiter are bytes that never occur in UTF-8, so no string collides with them.
    """
    fields_sql = ", ".join(
        f"coalesce({_text_sql(field)}, CAST(X'FE' AS STRING))"
        for field in schema.fields
    )
    return F.expr(f"unhex(sha2(concat_ws(CAST(X'FF' AS STRING), {fields_sql}), 256))")
