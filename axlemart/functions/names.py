"""Reference columns by their literal names, which in raw data may contain dots, spaces or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr


def quote(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name, without treating dots as struct field access."""
    return col(quote(name))


def unused_name(name: str, *dfs: DataFrame) -> str:
    """Prefix a lowercase temporary column name with underscores until it collides with no column in ``dfs``."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def ascending(names: Iterable[str]) -> list[Column]:
    """Return the warehouse's standard sort order: ascending, strings by code point, nulls last."""
    return [asc_nulls_last(quote(name)) for name in names]


def all_present(names: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return expr(" AND ".join(f"{quote(name)} IS NOT NULL" for name in names) or "true")
