"""Strict parsers for trimmed string columns that return null on invalid input.

Spark's casts are too permissive for dirty data (``1d`` and ``0x1p3`` are doubles, ``2020`` is a date), so
values are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from axlemart.functions.names import quote

NUMBER_PATTERN = "^[+-]?(?:(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))$"
INTEGER_PATTERN = "^[+-]?[0-9]++$"
COMPACT_DATE_PATTERN = "^(?:19|20)[0-9]{6}$"


def _cast_matching(name: str, pattern: str, sql_type: str) -> Column:
    col_sql = quote(name)
    return expr(
        f"IF({col_sql} RLIKE '{pattern}', try_cast({col_sql} AS {sql_type}), NULL)"
    )


def parse_number(name: str) -> Column:
    """Parse decimal or scientific notation, ``inf`` or ``infinity`` as a double."""
    return _cast_matching(name, NUMBER_PATTERN, "DOUBLE")


def parse_integer(name: str) -> Column:
    """Parse digits with an optional sign as a bigint."""
    return _cast_matching(name, INTEGER_PATTERN, "BIGINT")


def parse_boolean(name: str) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean."""
    return _cast_matching(name, "^(?i:true|false)$", "BOOLEAN")


def parse_flag(name: str) -> Column:
    """Parse ``Y`` or ``N`` (case-insensitive) as a boolean."""
    return _cast_matching(name, "^[YyNn]$", "BOOLEAN")


def parse_compact_date(name: str) -> Column:
    """Parse ``YYYYMMDD`` as a date, accepting only valid dates from 1900 to 2099."""
    col_sql = quote(name)
    iso_date_sql = f"concat_ws('-', substr({col_sql}, 1, 4), substr({col_sql}, 5, 2), substr({col_sql}, 7, 2))"
    return expr(
        f"IF({col_sql} RLIKE '{COMPACT_DATE_PATTERN}', try_cast({iso_date_sql} AS DATE), NULL)"
    )


def to_whole_number(name: str) -> Column:
    """Cast a double to bigint, returning null if it is fractional or overflows 64 bits."""
    col_sql = quote(name)
    return expr(
        f"IF({col_sql} = rint({col_sql}) AND {col_sql} < {2**63}D, try_cast({col_sql} AS BIGINT), NULL)"
    )


def nan_as_null(name: str) -> Column:
    """Replace NaN with null, since Spark would otherwise include NaN in averages."""
    return expr(f"IF(isnan({quote(name)}), NULL, {quote(name)})")


def is_finite(name: str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null input."""
    return expr(f"abs(CAST({quote(name)} AS DOUBLE)) < CAST('Infinity' AS DOUBLE)")
