"""Infer a source's schema from all of its values, without sampling."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    map_filter,
    transform,
    transform_values,
    when,
)

from axlemart.functions.names import column
from axlemart.functions.parsing import parse_boolean, parse_integer, parse_number
from axlemart.functions.text import standardize_name, stripped
from axlemart.operators.cleaning import OTHER_FIELDS, convert_text
from axlemart.sources.spec import SourceSpec

# Tokens read as null in delimited text and XML. They must match the entire untrimmed field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# In order of precedence: a column gets the first type that can parse all of its values.
PARSERS = {"bigint": parse_integer, "double": parse_number, "boolean": parse_boolean}


def unless_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def infer_first_matching_types(
    cells_df: DataFrame, casts: Mapping[str, Column], all_null_type: str
) -> DataFrame:
    """Infer each column's type from rows of ``column_name``, ``position`` and string ``value``.

    Returns one row per column with its minimum ``position``, non-null ``value_count`` and ``inferred_type``:
    the first type whose cast succeeds for every non-null value, falling back to string.
    """
    counts = [
        count(cast_expr).alias(f"as_{index}")
        for index, cast_expr in enumerate(casts.values())
    ]
    when_clauses = " ".join(
        f"WHEN as_{index} THEN '{sql_type}'" for index, sql_type in enumerate(casts)
    )
    return (
        cells_df.groupBy("column_name")
        .agg(
            F.min("position").alias("position"),
            count("value").alias("value_count"),
            *counts,
        )
        .selectExpr(
            "column_name",
            "position",
            f"CASE value_count WHEN 0 THEN '{all_null_type}' {when_clauses} ELSE 'string' END AS inferred_type",
            "value_count",
        )
    )


def infer_types(cells_df: DataFrame) -> DataFrame:
    """Infer types from plain text. Numbers are trimmed but booleans are not. All-null columns become double."""
    casts = {
        name: parse("value" if name == "boolean" else "stripped")
        for name, parse in PARSERS.items()
    }
    return infer_first_matching_types(
        cells_df.withColumn("stripped", stripped("value")), casts, "double"
    )


@dataclass(frozen=True)
class ColumnLayout:
    """The ``types`` of the fields with dedicated columns, and whether there are any overflow fields."""

    types: dict[str, str]
    has_others: bool

    @property
    def names(self) -> Column:
        """The field names in ``types`` as an array literal."""
        return lit(list(self.types)).cast("array<string>")

    @property
    def columns(self) -> list[str]:
        """The output columns after ``file_id``, with a numeric suffix where standardized names collide."""
        overflow_columns = [OTHER_FIELDS] * self.has_others
        used_names = {"file_id", *overflow_columns}
        result = []
        for name in self.types:
            candidate, suffix = name or "unnamed", 1
            while standardize_name(candidate) in used_names:
                suffix += 1
                candidate = f"{name or 'unnamed'}_{suffix}"
            used_names.add(standardize_name(candidate))
            result.append(candidate)
        return result + overflow_columns

    def others(self, field_map: Column) -> list[Column]:
        """Return the overflow map column, if needed, holding non-null fields that have no dedicated column."""
        if not self.has_others:
            return []
        overflow = map_filter(
            field_map,
            lambda name, value: value.isNotNull() & ~name.isin(list(self.types)),
        )
        return [overflow.alias(OTHER_FIELDS)]


def build_column_layout(
    inferred_df: DataFrame,
    spec: SourceSpec,
    widened: Mapping[str, str],
    nested: bool = False,
) -> ColumnLayout:
    """Build a layout of the declared columns, then the most populated inferred columns in position order.

    ``widened`` overrides their types. With ``nested``, all-null parents of nested columns are excluded.
    """
    declared = spec.declared_types()
    undeclared_df = inferred_df.filter(~col("column_name").isin(list(declared)))
    most_populated = undeclared_df.orderBy(
        desc("value_count"), "position", "column_name"
    ).take(spec.own_columns + 1)
    selected = sorted(
        most_populated[: spec.own_columns],
        key=lambda row: (row.position, row.column_name),
    )
    names = [*declared, *(row.column_name for row in selected)]

    def is_null_parent(row: Row) -> bool:
        return (
            nested
            and not row.value_count
            and any(name.startswith(f"{row.column_name}.") for name in names)
        )

    inferred = {
        row.column_name: row.inferred_type
        for row in selected
        if not is_null_parent(row)
    }
    types = {
        name: widened.get(name, sql_type)
        for name, sql_type in (declared | inferred).items()
    }
    return ColumnLayout(types, has_others=len(most_populated) > len(selected))


def build_typed_table(
    df: DataFrame, raw_values: Column, field_map: Column, layout: ColumnLayout
) -> DataFrame:
    """Return ``file_id`` and the layout's columns, parsed by position from the ``raw_values`` array.

    ``field_map`` holds all of a record's raw values and is evaluated only if there are overflow fields.
    """
    overflow_columns = layout.others(
        transform_values(field_map, lambda _, text: unless_missing(text))
    )
    value_exprs = [f"get(texts, {index})" for index in range(len(layout.types))]
    result_df = (
        df.select(
            "file_id",
            transform(raw_values, unless_missing).alias("texts"),
            *overflow_columns,
        )
        .selectExpr("file_id", *value_exprs, *[OTHER_FIELDS] * len(overflow_columns))
        .toDF("file_id", *layout.columns)
    )
    column_types = dict(zip(layout.columns, layout.types.values()))
    for sql_type in sorted(set(column_types.values()) - {"string"}):
        parse = PARSERS.get(sql_type) or partial(_try_cast, sql_type)
        result_df = convert_text(
            result_df,
            [name for name in column_types if column_types[name] == sql_type],
            parse,
        )
    return result_df


def _try_cast(sql_type: str, name: str) -> Column:
    return column(name).try_cast(sql_type)
