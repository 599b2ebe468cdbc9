"""Fuel economy reports by make, model and model year.

Window functions over years run after aggregation, on one row per distinct model year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    isnotnull,
    lag,
    last,
    lit,
    try_divide,
    when,
)

from axlemart.operators.cleaning import select_complete_rows, drop_null_keys
from axlemart.operators.ranking import top_per_key
from axlemart.vehicles.recipe import VEHICLE_COLUMNS


def compute_trend_by_make(economy_df: DataFrame) -> DataFrame:
    """Compute average MPG and CO2 by make and model year, with the MPG ratio to the previous rated year."""
    year_window = Window.partitionBy("make").orderBy("model_year")
    yearly_df = (
        drop_null_keys(economy_df, ["make", "model_year"])
        .groupBy("make", "model_year")
        .agg(
            count("*").alias("rating_count"),
            avg("comb08").alias("avg_combined_mpg"),
            avg(when(col("co2") >= 0, col("co2"))).alias(
                "avg_co2"
            ),  # -1 means not measured
        )
    )
    return yearly_df.withColumns(
        {
            "previous_year": lag("model_year").over(year_window),
            "mpg_ratio": try_divide(
                "avg_combined_mpg", lag("avg_combined_mpg").over(year_window)
            ),
        }
    )


def leaders(economy_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` vehicles by average combined MPG for each model year and fuel type."""
    avg_mpg_df = (
        select_complete_rows(economy_df, [*VEHICLE_COLUMNS, "fuel_type", "comb08"])
        .groupBy(*VEHICLE_COLUMNS, "fuel_type")
        .agg(avg("comb08").alias("avg_combined_mpg"))
    )
    sort_columns = [desc("avg_combined_mpg"), asc("make"), asc("model")]
    top_df = top_per_key(
        avg_mpg_df, ["model_year", "fuel_type"], sort_columns, k, "mpg_rank"
    )
    return top_df.select(
        "model_year", "fuel_type", "mpg_rank", "make", "model", "avg_combined_mpg"
    )


def join_ratings_asof_year(
    complaints_df: DataFrame, economy_df: DataFrame
) -> DataFrame:
    """As-of join each vehicle with complaints to the latest rating at or before its model year.

    Unions both inputs and forward-fills the rating to avoid a non-equi join.
    """
    complaint_vehicles_df = drop_null_keys(complaints_df, VEHICLE_COLUMNS).select(
        *VEHICLE_COLUMNS, "complaint_id", lit(True).alias("complained")
    )
    yearly_df = (
        complaint_vehicles_df.unionByName(
            select_complete_rows(economy_df, [*VEHICLE_COLUMNS, "comb08"]),
            allowMissingColumns=True,
        )
        .groupBy(*VEHICLE_COLUMNS)
        .agg(
            F.max("complained").alias("complained"),
            count("complaint_id").alias("complaint_count"),
            avg("comb08").alias("mpg"),
        )
    )
    year_window = (
        Window.partitionBy("make", "model")
        .orderBy("model_year")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_fill_exprs = {
        "rated_year": last(
            when(isnotnull("mpg"), col("model_year")), ignorenulls=True
        ).over(year_window),
        "avg_combined_mpg": last("mpg", ignorenulls=True).over(year_window),
    }
    return (
        yearly_df.withColumns(forward_fill_exprs)
        .filter("complained")
        .drop("complained", "mpg")
    )
