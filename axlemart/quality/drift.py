"""Detect schema drift, null-rate drift and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    try_divide,
    unix_date,
)

from axlemart.functions.calendar import month_start, week_start
from axlemart.operators.cleaning import select_complete_rows, drop_null_keys

MISSING_RATE_TOLERANCE = Fraction(1, 10)


def detect_header_drift(
    headers_df: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Report the missing and extra columns in each file's header (``names``), and flag reordered columns."""
    expected = lit(list(expected_columns))
    return headers_df.select(
        "file_id",
        array_join(array_except(expected, "names"), ",").alias("missing_columns"),
        array_join(array_except("names", expected), ",").alias("extra_columns"),
        (
            array_intersect("names", expected) != array_intersect(expected, "names")
        ).alias("reordered"),
    )


def detect_missing_rate_drift(
    df: DataFrame,
    date_column: str,
    columns: Sequence[str],
    baseline_weeks: int = 8,
    tolerance: Fraction = MISSING_RATE_TOLERANCE,
) -> DataFrame:
    """Compare each column's weekly null rate with its pooled rate over the preceding ``baseline_weeks``."""
    weekly_df = (
        drop_null_keys(df, [date_column])
        .groupBy(week_start(date_column).alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            *[count_if(isnull(name)).alias(name) for name in columns],
        )
        .unpivot(["week_start", "row_count"], list(columns), "column_name", "missing")
    )
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline_columns = {
        "missed_before": F.sum("missing").over(baseline_window),
        "rows_before": F.sum("row_count").over(baseline_window),
    }
    has_drifted = _exceeds_baseline(
        ("missing", "row_count"), ("missed_before", "rows_before"), tolerance
    )
    return weekly_df.withColumns(baseline_columns).select(
        "week_start",
        "column_name",
        "row_count",
        try_divide("missing", "row_count").alias("missing_rate"),
        try_divide("missed_before", "rows_before").alias("baseline_rate"),
        coalesce(has_drifted, lit(False)).alias("drifted"),
    )


def _exceeds_baseline(
    rate: tuple[str, str], baseline: tuple[str, str], tolerance: Fraction
) -> Column:
    """Check whether a/b - c/d > tolerance, cross-multiplying as decimals so rounding cannot affect ties."""
    a, b, c, d = (col(name).cast("decimal(15, 0)") for name in (*rate, *baseline))
    return (a * d - c * b) * tolerance.denominator > b * d * tolerance.numerator


def compute_arrival_lag(
    details_df: DataFrame, threshold_days: Sequence[int] = (7, 30, 180)
) -> DataFrame:
    """Compute the share of rows added to the source file within each lag threshold, by month received."""
    lag = datediff("date_added", "date_received")
    shares = [
        avg((lag <= days).cast("int")).alias(f"within_{days}_days")
        for days in threshold_days
    ]
    return (
        select_complete_rows(details_df, ["date_received", "date_added"])
        .groupBy(month_start("date_received").alias("month_start"))
        .agg(
            count("*").alias("row_count"), *shares, F.max(lag).alias("longest_lag_days")
        )
    )
