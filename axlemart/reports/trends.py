"""Time series reports on complaints.

All window functions run on rows pre-aggregated by month or day. Dates range from 1900 to 2099, so
window partition size is bounded regardless of how many complaints a group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    min_by,
    unix_date,
    year,
)

from axlemart.functions.calendar import month_number, month_start
from axlemart.operators.cleaning import select_complete_rows
from axlemart.operators.star import total
from axlemart.storage.scratch import materialize


def count_monthly_complaints(details_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct complaints by ``keys`` and month received."""
    return (
        select_complete_rows(details_df, [*keys, "complaint_id", "date_received"])
        .groupBy(*keys, month_start("date_received").alias("month_start"))
        .agg(count_distinct("complaint_id").alias("complaints"))
    )


def get_first_received_dates(details_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest ``date_received`` for each complaint within each group."""
    valid_df = select_complete_rows(
        details_df, [*keys, "complaint_id", "date_received"]
    )
    return valid_df.groupBy(*keys, "complaint_id").agg(
        F.min("date_received").alias("date_received")
    )


def compute_monthly_trend(details_df: DataFrame) -> DataFrame:
    """Count monthly complaints by make, with the trailing 12-month total and the count a year earlier.

    Missing months between a make's first and last complaint are filled with zero.
    """
    month_window = Window.partitionBy("make").orderBy("month_start")
    month_sequence = expr(
        "sequence(month_start, coalesce(add_months(next_month, -1), month_start), INTERVAL 1 MONTH)"
    )
    gap_filled_df = (
        count_monthly_complaints(details_df, ["make"])
        .withColumn("next_month", lead("month_start").over(month_window))
        .withColumn("month", explode(month_sequence))
        .selectExpr(
            "make", "month", "IF(month = month_start, complaints, 0) AS complaints"
        )
        .withColumnRenamed("month", "month_start")
    )
    return gap_filled_df.withColumns(
        {
            "trailing_12": F.sum("complaints").over(month_window.rowsBetween(-11, 0)),
            "year_ago": lag("complaints", 12).over(month_window),
        }
    )


def detect_spikes(
    details_df: DataFrame, min_complaints: int = 5, factor: int = 3, months: int = 12
) -> DataFrame:
    """Detect monthly complaint counts per model and component above ``factor`` times the baseline.

    The baseline is the monthly average over the preceding ``months``.
    """
    keys = ["make", "model", "component"]
    counts_df = materialize(
        count_monthly_complaints(details_df, keys).withColumn(
            "month", month_number("month_start")
        ),
        "monthly",
    )
    baseline_window = (
        Window.partitionBy(*keys).orderBy("month").rangeBetween(-months, -1)
    )
    has_history = col("month") >= counts_df.agg(F.min("month")).scalar() + months
    is_spike = expr(
        f"complaints >= {min_complaints} AND complaints * {months} > earlier * {factor}"
    )
    return (
        counts_df.withColumn(
            "earlier", coalesce(F.sum("complaints").over(baseline_window), lit(0))
        )
        .filter(has_history & is_spike)
        .select(
            *keys,
            "month_start",
            "complaints",
            (col("earlier") / months).alias("baseline"),
        )
    )


def compute_reporting_delay(details_df: DataFrame) -> DataFrame:
    """Summarize days from failure to complaint by make and year, with exact percentiles from a histogram."""
    keys = ["make", "received_year"]
    histogram_df = (
        select_complete_rows(
            details_df, ["complaint_id", "make", "failure_date", "date_received"]
        )
        .distinct()
        .groupBy(
            "make",
            year("date_received").alias("received_year"),
            datediff("date_received", "failure_date").alias("days"),
        )
        .agg(count("*").alias("reports"))
        .withColumn("delays", expr("IF(days >= 0, reports, 0)"))
    )
    window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "so_far": F.sum("delays").over(window.orderBy("days")),
            "all_delays": F.sum("delays").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(days) FILTER (WHERE days >= 0 AND so_far * 100 >= all_delays * {percent})"
        )

    return cumulative_df.groupBy(*keys).agg(
        total("delays").alias("delay_count"),
        total(col("reports") - col("delays")).alias("negative_count"),
        expr("try_divide(sum(days * delays), sum(delays))").alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def find_repeat_failures(details_df: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Sessionize complaints by VIN and component, and return episodes with at least two complaints.

    A gap of more than ``max_gap_days`` between consecutive complaints starts a new episode.
    """
    keys = ["vin", "component"]
    date_window = Window.partitionBy(*keys).orderBy("date_received")
    return (
        get_first_received_dates(details_df, keys)
        .groupBy(*keys, "date_received")
        .count()
        .withColumn(
            "gap", datediff("date_received", lag("date_received").over(date_window))
        )
        .withColumn("episode", count_if(col("gap") > max_gap_days).over(date_window))
        .groupBy(*keys, "episode")
        .agg(
            F.min("date_received").alias("first_received"),
            F.max("date_received").alias("last_received"),
            F.sum("count").alias("complaints"),
        )
        .filter("complaints >= 2")
        .drop("episode")
    )


def first_alerts(
    daily: DataFrame, keys: Sequence[str], threshold: int = 5, days: int = 30
) -> DataFrame:
    """Return the first date on which each group's rolling total over ``days`` reaches ``threshold``.

    ``daily`` must contain a ``count`` per group and day.
    """
    rolling_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date("date_received"))
        .rangeBetween(1 - days, 0)
    )
    return (
        daily.withColumn("recent", F.sum("count").over(rolling_window))
        .filter(col("recent") >= threshold)
        .groupBy(*keys)
        .agg(
            F.min("date_received").alias("alert_date"),
            min_by("recent", "date_received").alias("window_complaints"),
        )
    )
