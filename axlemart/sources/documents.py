"""Convert JSON and XML records into typed rows. Both are encoded as field maps, as described in ``cells``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    posexplode,
    transform,
    try_element_at,
    when,
)

from axlemart.sources.columns import (
    infer_first_matching_types,
    infer_types,
    build_column_layout,
    build_typed_table,
    unless_missing,
)
from axlemart.sources.spec import SourceSpec
from axlemart.sources.unpacking import UnpackResult

_LIST_TYPE = "array<string>"

_IS_NUMBER_SQL = "{0} >= '-' AND {0} < ':'"

# SQL templates that cast a JSON cell to each type, narrowest first. A type mismatch yields null.
_CAST_SQL_BY_TYPE = {
    "bigint": f"IF({_IS_NUMBER_SQL}, try_cast({{0}} AS BIGINT), NULL)",
    "double": f"IF({_IS_NUMBER_SQL}, try_cast({{0}} AS DOUBLE), NULL)",
    "boolean": "CASE {0} WHEN 'true' THEN true WHEN 'false' THEN false END",
}
_CELL_TEXT_SQL = """IF(startswith({0}, '"'), substr({0}, 2), {0})"""
_STRING_OR_NUMBER_SQL = f"""CASE WHEN startswith({{0}}, '"') THEN substr({{0}}, 2) WHEN {_IS_NUMBER_SQL} THEN {{0}} END"""


def read_xml(
    unpacked: UnpackResult, spec: SourceSpec, widened: Mapping[str, str]
) -> DataFrame:
    """Read one row per child of the root element. Undeclared column types are inferred as for delimited text."""
    records_df = _records(unpacked)
    cells_df = _get_undeclared_cells(records_df, spec).withColumn(
        "value", unless_missing(col("value"))
    )
    layout = build_column_layout(infer_types(cells_df), spec, widened)
    raw_values = transform(layout.names, lambda name: try_element_at("fields", name))
    return build_typed_table(records_df, raw_values, col("fields"), layout)


def read_json(
    unpacked: UnpackResult, spec: SourceSpec, widened: Mapping[str, str]
) -> DataFrame:
    """Read one row per record, flattening nested fields to dotted names. Lists and strings are kept intact.

    Declared string columns also accept numbers, preserved verbatim; any other mismatch with a declared type
    yields null. Undeclared columns get the narrowest type that fits all values, or string for mixed types.
    """
    records_df = _records(unpacked)
    declared = spec.declared_types()
    casts = {
        sql_type: expr(_build_cast_sql(sql_type, "value", strict=False))
        for sql_type in _CAST_SQL_BY_TYPE
    }
    casts[_LIST_TYPE] = when(col("value").startswith("["), True)
    layout = build_column_layout(
        infer_first_matching_types(
            _get_undeclared_cells(records_df, spec), casts, "string"
        ),
        spec,
        widened,
        nested=True,
    )

    types = layout.types.items()
    raw_columns = [
        try_element_at("lists" if sql_type == _LIST_TYPE else "fields", lit(name))
        for name, sql_type in types
    ]
    overflow_columns = layout.others(
        expr(
            f"transform_values(fields, (name, cell) -> {_CELL_TEXT_SQL.format('cell')})"
        )
    )
    aliases = [f"_{index}" for index in range(len(raw_columns) + len(overflow_columns))]
    cast_exprs = [
        _build_cast_sql(sql_type, alias, name in declared)
        for alias, (name, sql_type) in zip(aliases, types)
    ]
    cells_df = records_df.select("file_id", *raw_columns, *overflow_columns).toDF(
        "file_id", *aliases
    )
    return cells_df.selectExpr(
        "file_id", *cast_exprs, *aliases[len(cast_exprs) :]
    ).toDF("file_id", *layout.columns)


def _records(unpacked: UnpackResult) -> DataFrame:
    return unpacked.blocks.select("file_id", inline("objects"))


def _get_undeclared_cells(records_df: DataFrame, spec: SourceSpec) -> DataFrame:
    cells_df = records_df.select(
        posexplode("fields").alias("position", "column_name", "value")
    )
    return cells_df.filter(~col("column_name").isin(list(spec.declared_types())))


def _build_cast_sql(sql_type: str, cell_sql: str, strict: bool) -> str:
    text_template = _STRING_OR_NUMBER_SQL if strict else _CELL_TEXT_SQL
    if sql_type == _LIST_TYPE:
        return f"transform({cell_sql}, item -> {text_template.format('item')})"
    return _CAST_SQL_BY_TYPE.get(
        sql_type, f"try_cast({text_template} AS {sql_type})"
    ).format(cell_sql)
