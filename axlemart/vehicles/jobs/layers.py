"""Entry points for pipeline stages and the warehouse refresh."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from axlemart.concurrency import map_concurrently
from axlemart.operators.profiling import with_table_name, shape
from axlemart.operators.sets import create_local_table, union_all
from axlemart.plans import stages
from axlemart.plans.ingestion import IngestionBatch
from axlemart.plans.warehouse import RefreshStoppedError, Warehouse
from axlemart.sinks.relational import target_from_settings
from axlemart.sources.landing import land_downloads
from axlemart.sources.reader import filter_files_by_source
from axlemart.storage.layer import Layer
from axlemart.storage.releases import ReleaseStore
from axlemart.storage.scratch import get_output_folder
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import FACT_COMPLAINTS, RAW_TABLE_NAMES, PIPELINE_SPEC


def _prepare_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, get_output_folder(spark, "warehouse"), PIPELINE_SPEC)
    downloads = filter_files_by_source(
        Mart(spark, data_dir).downloads(), PIPELINE_SPEC.sources
    )
    return warehouse, land_downloads(downloads, warehouse.landing)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly refresh from downloads to exports and return summary metrics for the serving tables."""
    warehouse, files = _prepare_warehouse(spark, data_dir)
    warehouse.refresh(files)
    return stages.summarize_star_schema(PIPELINE_SPEC, warehouse.target.read)


def refresh_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, profile and clean a batch so it can be inspected before publishing."""
    warehouse, files = _prepare_warehouse(spark, data_dir)
    summaries = warehouse.refresh(files, last="clean")
    source_tables = [(spec.dataset_key, spec.table) for spec in PIPELINE_SPEC.sources]
    duplicate_counts_df = (
        summaries["profile"]
        .filter("ordinal = 1")
        .select("table_name", col("duplicate_rows").alias("raw_duplicate_rows"))
    )
    return (
        create_local_table(
            spark, source_tables, "dataset_key string, table_name string"
        )
        .join(summaries["clean"], "table_name")
        .join(duplicate_counts_df, "table_name")
        .select("dataset_key", "raw_rows", "raw_duplicate_rows", "processed_rows")
    )


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by stopping a refresh between the dimension and fact builds, then resuming it.

    Returns the exported complaint fact table, which must match that of an uninterrupted run.
    """
    warehouse, files = _prepare_warehouse(spark, data_dir)
    fact_names = {fact.name for fact in PIPELINE_SPEC.facts}
    with contextlib.suppress(RefreshStoppedError):
        warehouse.refresh(files, should_stop=lambda step: step in fact_names)
    warehouse.resume()
    return warehouse.target.read(FACT_COMPLAINTS.name)


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every catalog source into the raw layer and report provenance, file counts and row counts."""
    mart = Mart(spark, data_dir)
    specs = mart.catalog()
    files = land_downloads(
        filter_files_by_source(mart.downloads(), specs),
        get_output_folder(spark, "landing"),
    )
    return IngestionBatch(
        files, specs, Layer.output(spark, "raw"), Layer.output(spark, "reports")
    ).load()


def profile_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, types, missing values and duplicate rows of the raw tables before cleaning."""
    return stages.profile(
        Mart(spark, data_dir).raw_layer(in_plain_folder=RAW_TABLE_NAMES)
    )


def clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed layer and return a row count reconciliation for each raw table."""
    mart = Mart(spark, data_dir)
    return stages.clean(mart.raw_layer(), Layer.output(spark, "processed"), mart.recipe)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three dimensions and three facts in one release, and report row counts and totals."""
    mart = Mart(spark, data_dir)
    return stages.model(
        mart.processed_layer(),
        ReleaseStore(spark, get_output_folder(spark, "curated")),
        mart.recipe,
    )


def export_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each curated table as CSV, as a relational table and as a CREATE TABLE script."""
    curated_layer = Layer.scratch(spark, "curated")
    tables = dict(
        zip(PIPELINE_SPEC.tables, Mart(spark, data_dir).star(*PIPELINE_SPEC.tables))
    )
    map_concurrently(
        spark, lambda table: curated_layer.write(table.name, tables[table]), tables
    )
    target = target_from_settings(spark, get_output_folder(spark, "serving"))
    return stages.export(curated_layer, get_output_folder(spark, "exports"), target)


def _summarize_layer(layer: Layer) -> DataFrame:
    empty_df = create_local_table(
        layer.spark, [], "table_name string, row_count bigint, column_count int"
    )
    return union_all(
        [
            empty_df,
            *[with_table_name(name, shape(layer.read(name))) for name in layer.names()],
        ]
    )


def scan_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw layer's tables with their row and column counts."""
    return _summarize_layer(Mart(spark, data_dir).raw_layer())


def write_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw layer, which the next refresh overwrites, and list the archived tables."""
    raw_layer = Mart(spark, data_dir).raw_layer()
    archive_layer = Layer.output(spark, "archive")
    map_concurrently(
        spark,
        lambda name: archive_layer.write(name, raw_layer.read(name)),
        raw_layer.names(),
    )
    return _summarize_layer(archive_layer)
