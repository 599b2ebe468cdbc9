"""Forecast monthly complaints per component as (level + damped trend) * seasonal index.

A single component's series is too noisy to estimate its own seasonality, so all components share one seasonal
index. Every step is an aggregation over the monthly counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    months_between,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from axlemart.reports.trends import count_monthly_complaints
from axlemart.storage.scratch import materialize

HORIZON_MONTHS = 12

# Each forecast month retains this fraction of the previous month's growth (Gardner and McKenzie, 1985).
DAMPING = 0.8


def forecast_by_component(
    details: DataFrame, first_month: date, history_months: int = 48
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` for 12 months from ``first_month``, fitted on the preceding months."""
    series = materialize(
        _with_trend(_build_monthly_series(details, first_month, history_months)),
        "series",
    )
    # The level is the mean of the last twelve months, which is centred 6.5 months before the first forecast month.
    damped_trend = (
        f"slope * {DAMPING} * (1 - pow({DAMPING}, time + 6.5)) / (1 - {DAMPING})"
    )
    return (
        series.filter("time >= 0")
        .join(_compute_seasonal_indexes(series), "season", "left")
        .select(
            "component",
            add_months(lit(first_month), "time").alias("month_start"),
            "actual",
            expr(
                f"greatest(level + {damped_trend}, 0) * coalesce(seasonal_index, 1)"
            ).alias("forecast"),
        )
    )


def _build_monthly_series(
    details: DataFrame, first_month: date, history_months: int
) -> DataFrame:
    """Return ``actual`` counts for each component with history, by ``time`` (months since ``first_month``)."""
    month_offset = months_between("month_start", lit(first_month)).cast("int")
    counts = materialize(
        count_monthly_complaints(details, ["component"]).withColumn(
            "time", month_offset
        ),
        "monthly",
    )
    return (
        counts.filter(col("time").between(-history_months, -1))
        .select("component")
        .distinct()
        .withColumn(
            "time", explode(sequence(lit(-history_months), lit(HORIZON_MONTHS - 1)))
        )
        .join(counts, ["component", "time"], "left")
        .selectExpr(
            "component",
            "time",
            "pmod(time, 12) AS season",
            "coalesce(complaints, 0) AS actual",
        )
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add each component's least-squares trend line and recent ``level``, using only its historical months."""
    history = when(col("time") < 0, col("actual"))
    component_window = Window.partitionBy("component")
    return series.withColumns(
        {
            "slope": coalesce(
                regr_slope(history, "time").over(component_window), lit(0.0)
            ),
            "intercept": regr_intercept(history, "time").over(component_window),
            "level": avg(when(col("time") >= -12, history)).over(component_window),
        }
    )


def _compute_seasonal_indexes(series: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of historical counts to the trend lines for each calendar month."""
    index = expr("(sum(actual) + 1) / (sum(greatest(intercept + slope * time, 0)) + 1)")
    return (
        series.filter("time < 0").groupBy("season").agg(index.alias("seasonal_index"))
    )
