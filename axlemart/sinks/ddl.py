"""SQL column types for a serving database, and whether the data fits them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, expr, inline, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from axlemart.functions.names import quote
from axlemart.functions.nested import FLOAT_TYPES
from axlemart.functions.parsing import is_finite

# The serving database's column types. Whatever is not listed is stored as text.
TEXT_LENGTH = 255
TEXT_TYPE = f"VARCHAR({TEXT_LENGTH})"
SQL_TYPES = {
    "INT": (IntegralType,),
    "FLOAT": FLOAT_TYPES,
    "DATETIME": (TimestampType, TimestampNTZType, DateType),
    "BIT": (BooleanType,),
}


def sql_type(field: StructField) -> str:
    """The column's type in the serving database."""
    return next(
        (
            name
            for name, types in SQL_TYPES.items()
            if isinstance(field.dataType, types)
        ),
        TEXT_TYPE,
    )


def get_sql_column_name(field: StructField) -> str:
    """The column's name in the serving database."""
    return field.name.replace(" ", "_")


def build_create_table_ddl(table: str, schema: StructType) -> str:
    """A ``CREATE TABLE`` statement with one line per column."""
    lines = ",\n".join(
        f"    {get_sql_column_name(field)} {sql_type(field)}" for field in schema.fields
    )
    return f"CREATE TABLE {table} (\n{lines}\n);\n"


def _violates_sql_type(field: StructField) -> Column:
    value, target = quote(field.name), sql_type(field)
    if target == "INT":
        return expr(f"{value} NOT BETWEEN {-(2**31)} AND {2**31 - 1}")
    if target == "FLOAT":
        return ~is_finite(field.name)
    return (
        expr(f"length(CAST({value} AS STRING)) > {TEXT_LENGTH}")
        if target == TEXT_TYPE
        else lit(False)
    )


def check_sql_type_compatibility(df: DataFrame) -> DataFrame:
    """Per column, from one scan: its SQL type, its longest text, and the rows that the type cannot hold."""

    def report(ordinal: int, field: StructField) -> Column:
        is_text = isinstance(field.dataType, StringType)
        return struct(
            lit(get_sql_column_name(field)).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(sql_type(field)).alias("sql_type"),
            expr(
                f"max(length({quote(field.name)}))" if is_text else "CAST(NULL AS INT)"
            ).alias("max_length"),
            count_if(_violates_sql_type(field)).alias("misfit_count"),
        )

    reports = array(
        *[report(ordinal, field) for ordinal, field in enumerate(df.schema.fields, 1)]
    )
    return (
        df.agg(reports.alias("columns"))
        .select(inline("columns"))
        .withColumn("fits", expr("misfit_count = 0"))
    )
