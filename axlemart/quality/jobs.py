"""Entry points for data profiling and data quality checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from axlemart.operators import profiling
from axlemart.operators.cleaning import get_columns_of_type
from axlemart.operators.joins import lookup
from axlemart.operators.sets import union_all
from axlemart.operators.sketches import estimate_column_cardinality
from axlemart.operators.star import build_star
from axlemart.plans import stages
from axlemart.plans.lineage import build_fact_lineage
from axlemart.quality import drift, keys, positions, reconciliation, records
from axlemart.sources.delimited import headers
from axlemart.sources.reader import filter_files_by_source
from axlemart.sources.unpacking import unpack
from axlemart.storage.layer import Layer
from axlemart.storage.scratch import materialize
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import (
    COMPLAINTS,
    ECONOMY,
    PIPELINE_SPEC,
    STATIONS,
    VEHICLE_COLUMNS,
)
from axlemart.vehicles.sources import ECONOMY_CSV


def _profile_raw_tables(
    spark: SparkSession, data_dir: str, profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profiling.with_table_name(name, profiler(df))
        for name, df in Mart(spark, data_dir).raw_tables().items()
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first five raw complaints."""
    return profiling.preview(Mart(spark, data_dir).raw(COMPLAINTS))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each raw table."""
    return _profile_raw_tables(spark, data_dir, profiling.shape)


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal position, data type and non-missing value count of each raw column."""
    profile_df = _profile_raw_tables(spark, data_dir, profiling.column_profile)
    return profile_df.select(
        "table_name", "column_name", "ordinal", "data_type", "filled_count"
    )


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in each raw column."""
    return _profile_raw_tables(spark, data_dir, profiling.column_profile).select(
        "table_name", "column_name", "missing_count"
    )


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns with the most missing values in each raw table."""
    ranked_df = _profile_raw_tables(spark, data_dir, profiling.column_profile).filter(
        "missing_rank IS NOT NULL"
    )
    return ranked_df.select(
        "table_name", "missing_rank", "column_name", "missing_count"
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each raw table."""
    profile_df = _profile_raw_tables(spark, data_dir, profiling.table_profile)
    return profile_df.filter("ordinal = 1").select("table_name", "duplicate_rows")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw string or ID column to identify candidate keys in one scan."""
    return _profile_raw_tables(
        spark,
        data_dir,
        lambda df: estimate_column_cardinality(
            df, get_columns_of_type(df, StringType, LongType)
        ),
    )


def profile_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, standard deviation and exact median of the staged numeric columns."""
    mart = Mart(spark, data_dir)
    return profiling.compute_numeric_statistics(
        {
            "stage_complaints": mart.staged(COMPLAINTS).drop("complaint_id"),
            "stage_fuel_economy": mart.staged(ECONOMY),
            "stage_stations": mart.staged(STATIONS),
        }
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw string column that cleaning would trim or convert to null."""
    return profiling.measure_cleaning_impact(Mart(spark, data_dir).raw_tables())


def quarantine_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine complaints that the fact tables would miscount, and return them with the reasons."""
    quarantined_df = records.quarantine(
        Mart(spark, data_dir).processed(COMPLAINTS), Layer.output(spark, "quarantine")
    )
    return quarantined_df.select("record_id", "complaint_id", "reasons")


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaint records that are overcounted because multiple versions remain after cleaning."""
    return records.find_conflicting_versions(
        Mart(spark, data_dir).raw(COMPLAINTS), "record_id"
    )


def reconcile_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a candidate star schema, fail on key violations, and reconcile its totals with the sources."""
    mart = Mart(spark, data_dir)
    read_staged = partial(stages.staged_table, mart.processed_layer(), mart.recipe)
    candidate_tables = build_star(spark, PIPELINE_SPEC.tables, read_staged)
    reconciliation.validate_key_integrity(PIPELINE_SPEC, candidate_tables.get)
    return reconciliation.compare_totals(read_staged, candidate_tables.get)


def vehicle_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the vehicle overlap between complaints and fuel economy ratings, per make."""
    mart = Mart(spark, data_dir)
    return keys.compute_source_coverage(
        mart.staged(COMPLAINTS), mart.staged(ECONOMY, repeats_ok=True)
    )


def match_unrated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unrated complaint vehicles to rated models to suggest spelling corrections."""
    mart = Mart(spark, data_dir)
    return keys.find_closest_rated_models(
        mart.staged(COMPLAINTS, repeats_ok=True), mart.staged(ECONOMY, repeats_ok=True)
    )


def recover_vehicles_by_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the vehicle for complaints without a vehicle key, using other rows with the same VIN."""
    return keys.impute_vehicles_by_vin(
        Mart(spark, data_dir).complaint_details(repeats_ok=True)
    )


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose coordinates are swapped, out of range, zero or far from their town's centre."""
    return positions.find_misplaced_positions(
        Mart(spark, data_dir).processed(STATIONS, repeats_ok=True)
    )


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find makes, models, states and cities with multiple spellings, and report the most frequent one."""
    raw_tables = Mart(spark, data_dir).raw_tables()
    vehicle_columns = ("make", "model")
    location_columns = ("state", "city")
    return keys.find_spelling_variants(
        [
            raw_tables[COMPLAINTS].select(*vehicle_columns, *location_columns),
            raw_tables[ECONOMY].select(*vehicle_columns),
            raw_tables[STATIONS].select(*location_columns),
        ]
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unexpected and reordered columns in each fuel economy CSV file."""
    unpacked_df = unpack(
        filter_files_by_source(Mart(spark, data_dir).downloads(), [ECONOMY_CSV]),
        [ECONOMY_CSV],
    )
    return drift.detect_header_drift(
        headers(unpacked_df, ECONOMY_CSV), list(ECONOMY_CSV.declared_types())
    )


def weekly_missing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekly complaint batches in which a column's null rate spikes above its baseline."""
    monitored_columns = [
        *VEHICLE_COLUMNS,
        "component",
        "city",
        "state",
        "vin",
        "mileage",
    ]
    return drift.detect_missing_rate_drift(
        Mart(spark, data_dir).complaint_details(), "date_added", monitored_columns
    )


def complaint_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure complaint arrival lag by month, to show how long monthly metrics remain provisional."""
    return drift.compute_arrival_lag(Mart(spark, data_dir).complaint_details())


def trace_fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fact row to its source files, counting the contributing rows unique to each file."""
    files_df = filter_files_by_source(
        Mart(spark, data_dir).downloads(), PIPELINE_SPEC.sources
    )
    lineage_df = materialize(build_fact_lineage(files_df, PIPELINE_SPEC), "lineage")
    with_urls_df = lookup(
        lineage_df, materialize(files_df.select("file_id", "url"), "urls"), ["file_id"]
    )
    return with_urls_df.select(
        "table_name", "fact_key", "file_id", "url", "held_rows", "sole_rows"
    )
