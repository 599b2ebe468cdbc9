"""Entry points that build the incremental tables by replaying historical data in batches.

Merge jobs continue from the state in the output directory, so the data directory may contain either the
full history or only new records.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from axlemart.concurrency import map_concurrently, run_concurrently
from axlemart.incremental.complaints import (
    ComplaintTotals,
    backfill_by_month,
    load_by_month,
)
from axlemart.incremental.keyed import KeyedTable
from axlemart.incremental.merging import extend_dimension
from axlemart.incremental.stations import (
    StationTable,
    station_versions,
    build_status_periods,
    summarize_status_transitions,
)
from axlemart.operators.sets import union_all
from axlemart.operators.star import build_star
from axlemart.operators.star_diff import diff_star_schemas
from axlemart.plans.stages import publish_release
from axlemart.storage import paths
from axlemart.storage.layer import Layer
from axlemart.storage.releases import ReleaseStore
from axlemart.storage.scratch import materialize, get_output_folder
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import (
    COMPLAINTS,
    DIM_VEHICLE,
    ECONOMY,
    PIPELINE_SPEC,
    STATION_UPDATES,
    STATIONS,
)

NEW_YEAR = date(2024, 1, 1)
MID_YEAR = date(2024, 7, 1)


def _split_at_cutoff(
    df: DataFrame, arrival_col: str, cutoff: date, undated_first: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that arrived before the cutoff and all remaining rows."""
    is_before_cutoff = coalesce(col(arrival_col) < cutoff, lit(undated_first))
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def upsert_stations(
    spark: SparkSession, data_dir: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Load the station snapshot, then upsert the weekly updates in two batches split at the cutoff."""
    mart = Mart(spark, data_dir)
    table = StationTable(spark, get_output_folder(spark, "station_list"))
    for raw_df in [
        mart.raw(STATIONS),
        *_split_at_cutoff(mart.raw(STATION_UPDATES), "fetched_at", cutoff),
    ]:
        table.merge(table.next_batch(), raw_df)
    return table.current()


def _read_station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = Mart(spark, data_dir)
    return union_all(
        station_versions(mart.raw(table)) for table in (STATIONS, STATION_UPDATES)
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of station status and access for point-in-time queries."""
    periods_df = build_status_periods(_read_station_versions(spark, data_dir))
    return Layer.output(spark, "curated").write("station_history", periods_df)


def station_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize station status transitions and the average time spent in the preceding status."""
    return summarize_status_transitions(_read_station_versions(spark, data_dir))


def extend_dim_vehicle(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_YEAR
) -> DataFrame:
    """Append new vehicles to the dimension as its next load, preserving existing surrogate keys.

    The first run starts with an initial load of the vehicles known as of the cutoff.
    """
    mart = Mart(spark, data_dir)
    complaints_df = mart.complaint_details(repeats_ok=True)
    ratings_df = mart.staged(ECONOMY, repeats_ok=True)
    table = KeyedTable(
        spark, get_output_folder(spark, "stable_dim_vehicle"), [DIM_VEHICLE.key]
    )
    if table.last_batch() is None:
        before_cutoff_df = _split_at_cutoff(
            complaints_df, "date_added", cutoff, undated_first=False
        )[0]
        extend_dimension(table, 1, DIM_VEHICLE, [before_cutoff_df, ratings_df])
    extend_dimension(
        table, table.next_batch(), DIM_VEHICLE, [complaints_df, ratings_df]
    )
    return table.read()


def merge_fact_complaints(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_YEAR
) -> DataFrame:
    """Load the complaint totals as of the cutoff, then merge later records and corrections."""
    totals = ComplaintTotals(spark, get_output_folder(spark, "complaint_totals"))
    details_df = Mart(spark, data_dir).complaint_details(repeats_ok=True)
    for batch_df in _split_at_cutoff(details_df, "date_added", cutoff):
        totals.merge(totals.next_batch(), batch_df)
    return totals.current()


def backfill_complaint_months(
    spark: SparkSession, data_dir: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Load complaints by month, backfill those added since the cutoff, and return monthly counts.

    Subsequent runs append only missing rows, which also count as backfilled.
    """
    details_df = materialize(Mart(spark, data_dir).complaint_details(), "details")
    table_dir = get_output_folder(spark, "complaints_by_month")
    if paths.exists(spark, table_dir):
        complaints_df = backfill_by_month(details_df, table_dir)
    else:
        initial_df, backfill_df = _split_at_cutoff(details_df, "date_added", cutoff)
        load_by_month(initial_df, table_dir, 1)
        complaints_df = load_by_month(backfill_df, table_dir, 2)
    return complaints_df.groupBy("month_start").agg(
        count("*").alias("row_count"),
        count_if(col("load_number") > 1).alias("backfilled_rows"),
        count_distinct("complaint_id").alias("distinct_complaints"),
    )


def diff_star_releases(
    spark: SparkSession, data_dir: str, cutoff: date = NEW_YEAR
) -> DataFrame:
    """Publish star schema releases for the cutoff and the current state, and return their row-level diff."""
    mart = Mart(spark, data_dir)
    releases = ReleaseStore(spark, get_output_folder(spark, "star_history"))
    complaints_df, ratings_df, stations_df = run_concurrently(
        spark,
        lambda: materialize(mart.complaint_details(), "details"),
        lambda: materialize(mart.staged(ECONOMY), "ratings"),
        lambda: upsert_stations(spark, data_dir),
    )
    before_cutoff_df = _split_at_cutoff(complaints_df, "date_added", cutoff)[0]
    cutoff_inputs = {
        COMPLAINTS: before_cutoff_df,
        ECONOMY: ratings_df,
        STATIONS: mart.staged(STATIONS),
    }
    current_inputs = {
        COMPLAINTS: complaints_df,
        ECONOMY: ratings_df,
        STATIONS: stations_df,
    }
    star_schemas = map_concurrently(
        spark,
        lambda staged: build_star(spark, PIPELINE_SPEC.tables, staged.get),
        [cutoff_inputs, current_inputs],
    )
    old_release, new_release = [
        publish_release(releases, star_schema) for star_schema in star_schemas
    ]
    return diff_star_schemas(
        PIPELINE_SPEC.dimensions, PIPELINE_SPEC.facts, old_release.get, new_release.get
    )
