"""Entry points for reading individual sources and auditing their files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from axlemart.concurrency import map_concurrently
from axlemart.functions.text import standard_name_of
from axlemart.operators.cleaning import rename_columns, select_existing
from axlemart.operators.profiling import column_profile
from axlemart.operators.sets import create_local_table, union_all
from axlemart.plans.ingestion import IngestionBatch
from axlemart.sources import delimited
from axlemart.sources.landing import land_downloads
from axlemart.sources.reader import (
    audit_files,
    get_delimited_specs,
    filter_files_by_source,
    read_records,
    read_source,
)
from axlemart.sources.spec import SourceSpec
from axlemart.sources.unpacking import UnpackResult, unpack
from axlemart.storage.layer import Layer
from axlemart.storage.scratch import get_output_folder
from axlemart.vehicles import sources
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import NETWORK_RENAMES


def _ingest(spark: SparkSession, data_dir: str, spec: SourceSpec) -> DataFrame:
    """Land one source's files, load its raw table, and return that table's declared columns."""
    downloads = filter_files_by_source(Mart(spark, data_dir).downloads(), [spec])
    files = land_downloads(downloads, get_output_folder(spark, "landing"))
    raw_layer = Layer.output(spark, "raw")
    IngestionBatch(files, [spec], raw_layer, Layer.output(spark, "reports")).load()
    selected_df = select_existing(
        raw_layer.read(spec.table), ["file_id", *spec.declared_types()]
    )
    return rename_columns(selected_df, NETWORK_RENAMES)


def _unpack_downloads(
    spark: SparkSession, data_dir: str, *specs: SourceSpec
) -> UnpackResult:
    return unpack(
        filter_files_by_source(Mart(spark, data_dir).downloads(), specs), specs
    )


def _add_dataset_key(spec: SourceSpec, df: DataFrame) -> DataFrame:
    return df.select(lit(spec.dataset_key).alias("dataset_key"), "*")


def ingest_complaint_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zipped, headerless, tab-separated Latin-1 complaint files into the raw layer."""
    return _ingest(spark, data_dir, sources.COMPLAINT_ARCHIVES)


def ingest_economy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fuel economy CSV files into the raw layer, matching columns by name since headers vary."""
    return _ingest(spark, data_dir, sources.ECONOMY_CSV)


def ingest_station_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station API's JSON responses into a flat raw table."""
    return _ingest(spark, data_dir, sources.STATION_RESPONSES)


def scan_json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load station lookups from JSON files containing a top-level array or a single object."""
    return _ingest(spark, data_dir, sources.STATION_LOOKUPS)


def scan_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fuel economy ratings from XML, with one row per child of the root element."""
    return _ingest(spark, data_dir, sources.ECONOMY_XML)


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test labs' pipe-delimited ratings with an inferred schema."""
    return read_source(Mart(spark, data_dir).downloads(), sources.ECONOMY_TXT)


def scan_zip_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data file in each zipped station dump, with inferred types."""
    return read_source(Mart(spark, data_dir).downloads(), sources.STATION_DUMPS)


def scan_headerless_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complaint files with columns numbered from 0 to inspect their actual layout."""
    return read_source(
        Mart(spark, data_dir).downloads(),
        replace(sources.COMPLAINT_ARCHIVES, columns=None),
    )


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fields of the station API responses, preserving their JSON types."""
    records = read_source(
        Mart(spark, data_dir).downloads(),
        replace(sources.STATION_RESPONSES, columns=None),
    )
    return rename_columns(records, NETWORK_RENAMES)


def scan_skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating record's fields and missing field count, skipping records with too many fields."""
    records = delimited.split_records(
        _unpack_downloads(spark, data_dir, sources.ECONOMY_CSV), sources.ECONOMY_CSV
    )
    return delimited.drop_overlong_records(records).selectExpr(
        "file_id", "fields", "width - size(fields) AS missing_fields"
    )


def overlong_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that ingestion drops for having too many fields, so they can be repaired."""
    specs = get_delimited_specs(Mart(spark, data_dir).catalog())
    unpacked = _unpack_downloads(spark, data_dir, *specs)
    empty_df = create_local_table(
        spark, [], "dataset_key string, file_id bigint, width int, fields array<string>"
    )
    record_dfs = [
        _add_dataset_key(
            spec, delimited.split_records(unpacked.of(spec), spec).drop("names")
        )
        for spec in specs
    ]
    return union_all([empty_df, *record_dfs]).filter("size(fields) > width")


def scan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of every source in the catalog without writing to the raw layer."""
    specs = Mart(spark, data_dir).catalog()
    unpacked = _unpack_downloads(spark, data_dir, *specs)

    def profile_source(spec: SourceSpec) -> DataFrame:
        profile_df = column_profile(read_records(unpacked, spec)).filter(
            "column_name != 'file_id'"
        )
        return _add_dataset_key(
            spec, profile_df.select("column_name", "data_type", "filled_count")
        )

    empty_df = create_local_table(
        spark,
        [],
        "dataset_key string, column_name string, data_type string, filled_count bigint",
    )
    return union_all([empty_df, *map_concurrently(spark, profile_source, specs)])


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct header field in the rating files with its standardized name and frequency."""
    spec = sources.ECONOMY_CSV
    header_field = explode(
        delimited.split_fields(col("header"), spec.field_delimiter)
    ).alias("header_field")
    counts_df = (
        _unpack_downloads(spark, data_dir, spec)
        .files.select(header_field)
        .groupBy("header_field")
        .count()
    )
    return counts_df.select(
        "header_field",
        standard_name_of(col("header_field")).alias("column_name"),
        col("count").alias("uses"),
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all its values, for delimited feeds with no declared schema."""
    specs = (sources.ECONOMY_TXT, sources.STATION_DUMPS)
    unpacked = _unpack_downloads(spark, data_dir, *specs)
    type_dfs = [
        _add_dataset_key(spec, delimited.infer_delimited_types(unpacked.of(spec), spec))
        for spec in specs
    ]
    return union_all(type_dfs).drop("position")


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's read status, selected archive member and dropped line count."""
    mart = Mart(spark, data_dir)
    specs = mart.catalog()
    return audit_files(unpack(mart.downloads(), specs), specs)
