"""Approximate aggregations using sketches, whose size stays bounded as the data grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    from_json,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    to_json,
)

from axlemart.functions.calendar import month_number, month_start
from axlemart.operators.cleaning import select_complete_rows, drop_null_keys
from axlemart.operators.sketches import distinct_sketch, frequent_items
from axlemart.vehicles.recipe import VEHICLE_COLUMNS


def estimate_mileage_quantiles(
    details_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of mileage at failure for each component."""
    quantiles = percentile_approx("mileage", [0.1, 0.5, 0.9], int(1 / rank_error))
    return (
        drop_null_keys(details_df, ["mileage"])
        .groupBy("component")
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "component",
            "value_count",
            "quantiles[0] AS p10",
            "quantiles[1] AS p50",
            "quantiles[2] AS p90",
        )
    )


def find_frequent_vehicles(
    staged_df: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find vehicles that account for at least ``min_share`` of the rows.

    Counts are accurate to within ``max_error`` times the total row count.
    """
    vehicles_df = select_complete_rows(staged_df, VEHICLE_COLUMNS)
    frequent_df = frequent_items(
        vehicles_df, to_json(struct(*VEHICLE_COLUMNS)), min_share, max_error
    )
    parsed_df = frequent_df.withColumn("vehicle", from_json("item", vehicles_df.schema))
    return parsed_df.select("vehicle.*", "approx_rows", "total_rows")


def estimate_rolling_distinct_vins(
    details_df: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate distinct VINs per make over the trailing ``window_months`` by merging monthly HLL sketches."""
    rolling_window = (
        Window.partitionBy("make")
        .orderBy(month_number("month_start"))
        .rangeBetween(1 - window_months, 0)
    )
    return (
        select_complete_rows(details_df, ["make", "vin", "date_received"])
        .groupBy("make", month_start("date_received").alias("month_start"))
        .agg(distinct_sketch("vin").alias("sketch"))
        .select(
            "make",
            "month_start",
            hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
                "approx_vins"
            ),
        )
    )
