"""Reports built on the star schema.

Fact tables are aggregated to the report's grain before being joined, so join fan-out cannot inflate measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, try_divide, when

from axlemart.operators.cleaning import drop_null_keys, fill_nulls
from axlemart.operators.joins import lookup, with_group_totals
from axlemart.storage.scratch import materialize
from axlemart.vehicles.recipe import FACT_COMPLAINTS, OPEN

_COMPLAINT_MEASURES = [measure.name for measure in FACT_COMPLAINTS.measures]


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _aggregate_by_key(key: str, fact_df: DataFrame, *measures: Column) -> DataFrame:
    return drop_null_keys(fact_df, [key]).groupBy(key).agg(*measures)


def summarize_by_make_and_state(
    complaints_df: DataFrame, vehicles_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Sum complaints, injuries and deaths by make and state. Unknown makes and states form their own groups."""
    with_make_df = lookup(
        complaints_df, vehicles_df.select("vehicle_key", "make"), ["vehicle_key"]
    )
    with_state_df = lookup(
        with_make_df,
        locations_df.select("location_key", "state"),
        ["location_key"],
        like=complaints_df,
    )
    return with_state_df.groupBy("make", "state").agg(*_sums(*_COMPLAINT_MEASURES))


def build_vehicle_scorecard(
    vehicles_df: DataFrame, complaints_df: DataFrame, economy_df: DataFrame
) -> DataFrame:
    """Combine safety and fuel efficiency metrics for each vehicle."""
    efficiency_df = _aggregate_by_key(
        "vehicle_key",
        economy_df,
        count("fuel_type_key").alias("fuel_types"),
        F.max("avg_combined_mpg").alias("best_combined_mpg"),
        F.min("avg_fuel_cost").alias("lowest_fuel_cost"),
    )
    safety_df = _aggregate_by_key(
        "vehicle_key", complaints_df, *_sums(*_COMPLAINT_MEASURES)
    )
    joined_df = vehicles_df.join(safety_df, "vehicle_key", "left").join(
        efficiency_df, "vehicle_key", "left"
    )
    return fill_nulls(joined_df, dict.fromkeys([*_COMPLAINT_MEASURES, "fuel_types"], 0))


def location_scorecard(
    locations_df: DataFrame, complaints_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Combine complaint and station counts for each location, with their shares of the state totals."""
    is_open = col("status_code") == OPEN
    supply_df = _aggregate_by_key(
        "location_key",
        stations_df,
        *_sums("station_count"),
        F.sum(when(is_open, col("station_count"))).alias("open_stations"),
    )
    counts_df = materialize(
        locations_df.join(
            _aggregate_by_key("location_key", complaints_df, *_sums("complaint_count")),
            "location_key",
            "left",
        )
        .join(supply_df, "location_key", "left")
        .fillna(0),
        "location-counts",
    )
    state_totals = [
        F.sum("complaint_count").alias("state_complaints"),
        F.sum("station_count").alias("state_stations"),
    ]
    return with_group_totals(counts_df, ["state"], *state_totals).select(
        *counts_df.columns,
        try_divide("complaint_count", "state_complaints").alias(
            "state_complaint_share"
        ),
        try_divide("station_count", "state_stations").alias("state_station_share"),
    )


def build_fuel_type_scorecard(
    fuel_types_df: DataFrame, economy_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Combine rated vehicle and station supply metrics for each fuel type."""
    demand_df = _aggregate_by_key(
        "fuel_type_key",
        drop_null_keys(economy_df, ["vehicle_key"]),
        count("*").alias(
            "vehicle_count"
        ),  # The fact table has one row per vehicle and fuel type
        avg("avg_combined_mpg").alias("mean_combined_mpg"),
    )
    supply_df = _aggregate_by_key(
        "fuel_type_key",
        stations_df,
        *_sums("station_count"),
        count_distinct("location_key").alias("location_count"),
    )
    return (
        fuel_types_df.join(demand_df, "fuel_type_key", "left")
        .join(supply_df, "fuel_type_key", "left")
        .fillna(0, ["vehicle_count", "station_count", "location_count"])
    )
