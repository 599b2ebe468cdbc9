"""Column expressions for grouping dates by calendar period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import month, trunc, year


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, so that a window range frame can span months with no rows."""
    return year(date_col) * 12 + month(date_col)
