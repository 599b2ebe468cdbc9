"""Entry points for individual processed, staged and curated warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlemart.operators.cleaning import clean
from axlemart.plans.recipe import get_processed_table_name
from axlemart.storage.layer import Layer
from axlemart.vehicles import recipe
from axlemart.vehicles.detail_fact import DETAIL_FACT, build_detail_fact
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import (
    COMPLAINTS,
    ECONOMY,
    PIPELINE_SPEC,
    STATION_UPDATES,
    STATIONS,
)


def _write_processed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    cleaned_df = clean(Mart(spark, data_dir).raw(table), PIPELINE_SPEC.rules_for(table))
    return Layer.output(spark, "processed").write(
        get_processed_table_name(table), cleaned_df
    )


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed complaints with whitespace trimmed, nulls normalized and duplicates dropped."""
    return _write_processed(spark, data_dir, COMPLAINTS)


def clean_fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed ratings with names uppercased, measures parsed and negative ratings dropped."""
    return _write_processed(spark, data_dir, ECONOMY)


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed stations with nested fields flattened, codes uppercased and coordinates parsed."""
    return _write_processed(spark, data_dir, STATIONS)


def clean_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply generic cleaning to the weekly station updates, a nested table with no table-specific rules."""
    return clean(Mart(spark, data_dir).raw(STATION_UPDATES))


def stage_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage complaints for the star schema with normalized join keys and numeric casualty counts."""
    return Mart(spark, data_dir).staged(COMPLAINTS)


def stage_complaint_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage complaints with typed dates, flags, VIN and mileage for time-series analysis."""
    return Mart(spark, data_dir).complaint_details()


def stage_fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage ratings for the star schema with vehicle, fuel type and five measures."""
    return Mart(spark, data_dir).staged(ECONOMY)


def stage_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage stations for the star schema with name, fuel type, location, status and coordinates."""
    return Mart(spark, data_dir).staged(STATIONS)


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per make, model and model year found in complaints or ratings."""
    return Mart(spark, data_dir).star(recipe.DIM_VEHICLE)[0]


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state and city in complaints or stations. Null cities share one row per state."""
    return Mart(spark, data_dir).star(recipe.DIM_LOCATION)[0]


def dim_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rating fuel names and station fuel codes, without mapping between them."""
    return Mart(spark, data_dir).star(recipe.DIM_FUEL_TYPE)[0]


def fact_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint, injury and death totals per vehicle, location and component."""
    return Mart(spark, data_dir).star(recipe.FACT_COMPLAINTS)[0]


def fact_fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average MPG, emissions and fuel cost per vehicle and fuel type."""
    return Mart(spark, data_dir).star(recipe.FACT_FUEL_ECONOMY)[0]


def fact_fuel_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station counts and average coordinates per location, fuel type and status."""
    return Mart(spark, data_dir).star(recipe.FACT_FUEL_STATIONS)[0]


def complaint_detail_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the row-level complaint fact table for drill-through from the aggregates."""
    mart = Mart(spark, data_dir)
    other_staged_dfs = [
        mart.staged(table, repeats_ok=True) for table in (ECONOMY, STATIONS)
    ]
    fact_df = build_detail_fact(mart.complaint_details(), *other_staged_dfs)
    return Layer.output(spark, "curated").write(DETAIL_FACT, fact_df)
