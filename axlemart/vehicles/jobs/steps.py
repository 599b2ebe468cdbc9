"""Entry points that each apply one cleaning or modelling step to a full table.

Use them to trace an unexpected metric in the star schema to the step that changed its source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlemart.operators import cleaning, ordering, sets
from axlemart.operators.joins import lookup
from axlemart.operators.star import Dimension, aggregate
from axlemart.vehicles import recipe
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import COMPLAINTS, ECONOMY, STATIONS, VEHICLE_COLUMNS


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested network operator fields of raw stations into top-level columns."""
    return cleaning.flatten(Mart(spark, data_dir).raw(STATIONS), "_")


def stringify_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the connectors and network operator of raw stations as JSON strings."""
    return cleaning.stringify_nested(Mart(spark, data_dir).raw(STATIONS))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace and normalize nulls in raw complaints, before deduplication."""
    return cleaning.clean_text(Mart(spark, data_dir).raw(COMPLAINTS))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from raw complaints."""
    return cleaning.drop_repeats(Mart(spark, data_dir).raw(COMPLAINTS))


def upper_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the configured text columns of raw ratings."""
    return cleaning.uppercase_text(
        Mart(spark, data_dir).raw(ECONOMY), recipe.ECONOMY_RULES.upper
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year and measures of raw ratings as numbers."""
    return cleaning.coerce_numeric(
        Mart(spark, data_dir).raw(ECONOMY), recipe.ECONOMY_RULES.numbers
    )


def filter_null_or_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed ratings with a negative combined MPG."""
    return cleaning.drop_negative(
        coerce_numeric(spark, data_dir), recipe.ECONOMY_RULES.nonnegative
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw rating columns to match the warehouse schema."""
    return cleaning.rename_columns(
        Mart(spark, data_dir).raw(ECONOMY), recipe.STAGED_ECONOMY.renames
    )


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw complaint columns used by the star schema."""
    return cleaning.select_existing(
        Mart(spark, data_dir).raw(COMPLAINTS), recipe.STAGED_COMPLAINTS.columns
    )


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the modelled complaint columns and normalize the join keys."""
    return cleaning.normalize_keys(
        select_existing(spark, data_dir), recipe.STAGED_COMPLAINTS.keys
    )


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the modelled complaint columns and fill missing or non-numeric casualty counts with 0."""
    parsed_df = cleaning.coerce_numeric(
        select_existing(spark, data_dir), recipe.STAGED_COMPLAINTS.numbers
    )
    return cleaning.fill_nulls(parsed_df, recipe.STAGED_COMPLAINTS.defaults)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged ratings with a null make, model or model year."""
    return cleaning.drop_null_keys(
        Mart(spark, data_dir).staged(ECONOMY), VEHICLE_COLUMNS
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the vehicle columns of staged complaints and ratings, keeping duplicates."""
    mart = Mart(spark, data_dir)
    return sets.union_all(
        mart.staged(source).select(*VEHICLE_COLUMNS)
        for source in recipe.DIM_VEHICLE.sources
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vehicles in complaints and ratings, including those with null key columns."""
    mart = Mart(spark, data_dir)
    sources = recipe.DIM_VEHICLE.sources
    return sets.union_distinct(
        mart.staged(source, repeats_ok=True).select(*VEHICLE_COLUMNS)
        for source in sources
    )


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the distinct vehicles in surrogate key assignment order, with nulls last."""
    return ordering.sort_nulls_last(union_distinct(spark, data_dir), VEHICLE_COLUMNS)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a gapless ``rating_key`` to staged ratings. Duplicate rows get consecutive keys."""
    ratings = Mart(spark, data_dir).staged(ECONOMY)
    return ordering.number_rows(ratings, ratings.columns, "rating_key")


def _lookup_dimension_key(
    spark: SparkSession, data_dir: str, source: str, dimension: Dimension
) -> DataFrame:
    mart = Mart(spark, data_dir)
    return lookup(mart.staged(source), mart.star(dimension)[0], dimension.columns)


def lookup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ``vehicle_key`` for each staged complaint."""
    return _lookup_dimension_key(spark, data_dir, COMPLAINTS, recipe.DIM_VEHICLE)


def lookup_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged station's ``location_key`` with a null-safe join, so null cities also match."""
    return _lookup_dimension_key(spark, data_dir, STATIONS, recipe.DIM_LOCATION)


def lookup_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ``fuel_type_key`` for each staged rating."""
    return _lookup_dimension_key(spark, data_dir, ECONOMY, recipe.DIM_FUEL_TYPE)


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations with a non-null name per state, fuel type and status, using the fact table's measure."""
    station_count, *_ = recipe.FACT_FUEL_STATIONS.measures
    return aggregate(
        Mart(spark, data_dir).staged(STATIONS),
        ["state", "fuel_type", "status_code"],
        [station_count],
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum injuries and deaths per vehicle, using the fact table's measures."""
    _, *casualty_measures = recipe.FACT_COMPLAINTS.measures
    return aggregate(
        Mart(spark, data_dir).staged(COMPLAINTS), VEHICLE_COLUMNS, casualty_measures
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the ratings per vehicle and fuel type, before surrogate keys replace the natural keys."""
    return aggregate(
        Mart(spark, data_dir).staged(ECONOMY),
        [*VEHICLE_COLUMNS, "fuel_type"],
        recipe.FACT_FUEL_ECONOMY.measures,
    )
