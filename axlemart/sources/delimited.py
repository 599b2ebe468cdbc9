"""Parse delimited records into typed rows.

A file's first record sets its field count: longer records are dropped and shorter ones are padded with nulls.
Columns are matched by standardized name, so files may reorder or omit them, or format their names differently.
Every block includes its file's header, so none of this requires a join or a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from axlemart.functions.text import standard_name_of
from axlemart.operators.tuning import add_optimizer_barrier
from axlemart.sources.columns import (
    infer_first_matching_types,
    infer_types,
    build_column_layout,
    build_typed_table,
    unless_missing,
)
from axlemart.sources.spec import SourceSpec
from axlemart.sources.unpacking import UnpackResult

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def split_fields(record: Column, delimiter: str) -> Column:
    """Split a record into fields. Only records that contain a quote need the quote-aware regex."""
    escaped_delimiter = delimiter if delimiter.isalnum() else "\\" + delimiter
    field_pattern = f'((?:"{_QUOTED_CONTENT_PATTERN}")?+[^{escaped_delimiter}]*+){escaped_delimiter}'
    quoted_pattern = f'(?s)^"({_QUOTED_CONTENT_PATTERN})"(.*)'

    def unquote(text: Column) -> Column:
        content = replace(regexp_extract(text, quoted_pattern, 1), lit('""'), lit('"'))
        suffix = regexp_extract(text, quoted_pattern, 2)
        return when(text.startswith('"'), concat(content, suffix)).otherwise(text)

    unquoted = transform(
        regexp_extract_all(concat(record, lit(delimiter)), lit(field_pattern)), unquote
    )
    return when(record.contains('"'), unquoted).otherwise(
        split(record, escaped_delimiter)
    )


def resolve_column_names(spec: SourceSpec) -> Column:
    """Derive column names from ``header``. Headerless files use the declared names, then positional indices."""
    first_record = split_fields(col("header"), spec.field_delimiter)
    if spec.has_header:
        return transform(first_record, standard_name_of)
    declared_names = lit(list(spec.declared_types())).cast("array<string>")
    return transform(
        first_record,
        lambda _, index: coalesce(get(declared_names, index), index.cast("string")),
    )


def headers(unpacked: UnpackResult, spec: SourceSpec) -> DataFrame:
    """Return the column ``names`` of every readable file."""
    return unpacked.files.filter("outcome = 'ok'").select(
        "file_id", resolve_column_names(spec).alias("names")
    )


def split_records(
    unpacked: UnpackResult, spec: SourceSpec, **block_columns: Column
) -> DataFrame:
    """Split each record into ``fields``, adding its file's ``names`` and ``width`` and any per-block columns."""
    records_df = (
        unpacked.blocks.select(
            "file_id", "records", resolve_column_names(spec).alias("names")
        )
        .withColumns({"width": size("names"), **block_columns})
        .withColumn("record", explode("records"))
        .withColumn("fields", split_fields(col("record"), spec.field_delimiter))
    )
    return add_optimizer_barrier(records_df.drop("records", "record"), "split")


def drop_overlong_records(records_df: DataFrame) -> DataFrame:
    """Drop split records that have more fields than their file has columns."""
    return records_df.filter("size(fields) <= width")


def _explode_headers(unpacked: UnpackResult, spec: SourceSpec) -> DataFrame:
    return headers(unpacked, spec).select(
        posexplode("names").alias("position", "column_name")
    )


def infer_delimited_types(unpacked: UnpackResult, spec: SourceSpec) -> DataFrame:
    """Infer column types from all valid records. If a file has duplicate column names, the first is used."""
    is_first = transform(
        "names", lambda name, index: array_position("names", name) == index + 1
    )
    column_name = get("names", "position").alias("column_name")
    cells_df = (
        drop_overlong_records(split_records(unpacked, spec, is_first=is_first))
        .select("names", "is_first", posexplode("fields").alias("position", "text"))
        .filter("get(is_first, position)")
        .select("position", column_name, unless_missing(col("text")).alias("value"))
    )
    return infer_types(
        cells_df.unionByName(_explode_headers(unpacked, spec), allowMissingColumns=True)
    )


def read_delimited(
    unpacked: UnpackResult, spec: SourceSpec, widened: Mapping[str, str]
) -> DataFrame:
    """Read the valid records. Declaring columns skips type inference and leaves undeclared ones as strings."""
    if spec.columns:
        inferred_df = infer_first_matching_types(
            _explode_headers(unpacked, spec).withColumn("value", col("column_name")),
            {},
            "string",
        )
    else:
        inferred_df = infer_delimited_types(unpacked, spec)
    layout = build_column_layout(inferred_df, spec, widened)

    def get_field_index(name: Column) -> Column:
        return (array_position("names", name) - 1).cast("int")

    def select_by_index(indices_col: str, values_col: str) -> Column:
        return expr(f"transform({indices_col}, slot -> get({values_col}, slot))")

    layout_indices = transform(layout.names, get_field_index)
    all_indices = transform(array_distinct("names"), get_field_index)
    records_df = drop_overlong_records(
        split_records(unpacked, spec, own=layout_indices, every=all_indices)
    )
    field_map = map_from_arrays(
        select_by_index("every", "names"), select_by_index("every", "fields")
    )
    return build_typed_table(
        records_df, select_by_index("own", "fields"), field_map, layout
    )
