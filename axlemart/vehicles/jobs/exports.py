"""Entry points that export individual tables or validate them before loading."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from axlemart.operators.profiling import with_table_name
from axlemart.operators.sets import union_all
from axlemart.operators.star import build_star
from axlemart.plans.recipe import get_processed_table_name
from axlemart.plans.stages import staged_table
from axlemart.sinks.csv import read_csv, write_csv
from axlemart.sinks.ddl import check_sql_type_compatibility
from axlemart.sinks.relational import ServingTarget, target_from_settings
from axlemart.storage.scratch import get_output_folder
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import COMPLAINTS, FACT_FUEL_ECONOMY, PIPELINE_SPEC


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed complaints, including free text, to CSV and read the exported files back."""
    complaints = Mart(spark, data_dir).processed(COMPLAINTS)
    folder = get_output_folder(spark, f"{get_processed_table_name(COMPLAINTS)}.csv")
    write_csv(complaints, folder)
    return read_csv(spark, folder, complaints.schema)


def load_fuel_economy(
    spark: SparkSession, data_dir: str, target: ServingTarget | None = None
) -> DataFrame:
    """Replace the fuel economy fact table in the serving database, and return the loaded table."""
    target = target or target_from_settings(spark, get_output_folder(spark, "serving"))
    target.replace(
        FACT_FUEL_ECONOMY.name, Mart(spark, data_dir).star(FACT_FUEL_ECONOMY)[0]
    )
    return target.read(FACT_FUEL_ECONOMY.name)


def warehouse_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each serving column's SQL type and whether loading it would cause overflow or truncation."""
    processed = Mart(spark, data_dir).processed_layer()
    tables = build_star(
        spark, PIPELINE_SPEC.tables, partial(staged_table, processed, PIPELINE_SPEC)
    )
    tables[get_processed_table_name(COMPLAINTS)] = processed.read(
        get_processed_table_name(COMPLAINTS)
    )
    return union_all(
        with_table_name(name, check_sql_type_compatibility(df))
        for name, df in tables.items()
    )
