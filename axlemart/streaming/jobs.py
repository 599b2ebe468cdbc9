"""Entry points that replay a stored table through a streaming job and return the job's output.

Each stores its tables and checkpoint in the output folder, so the next run processes only new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, length

from axlemart.operators.star import total
from axlemart.sources.reader import filter_files_by_source
from axlemart.storage.scratch import get_output_folder
from axlemart.streaming.base import StreamJob
from axlemart.streaming.complaints import (
    ComplaintFactJob,
    ProcessedComplaintsJob,
    VehicleAlertsJob,
    WeeklyComplaintsJob,
)
from axlemart.streaming.ingest import SourceIngestJob
from axlemart.streaming.stations import StationStatusJob
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import (
    COMPLAINTS,
    DIM_LOCATION,
    DIM_VEHICLE,
    STATION_UPDATES,
)
from axlemart.vehicles.sources import COMPLAINT_ARCHIVES


def _replay_and_get_result(job: StreamJob, history: DataFrame) -> DataFrame:
    job.replay(history)
    return job.result()


def _read_complaints_without_description(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return Mart(spark, data_dir).raw(COMPLAINTS).drop("complaint_description")


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each complaint archive once as it lands, and return per-file statistics for the raw table."""
    job = SourceIngestJob(
        spark, get_output_folder(spark, "streamed_archives"), COMPLAINT_ARCHIVES
    )
    raw = _replay_and_get_result(
        job,
        filter_files_by_source(Mart(spark, data_dir).downloads(), [COMPLAINT_ARCHIVES]),
    )
    return raw.groupBy("file_id").agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("distinct_records"),
        total(length("complaint_description")).alias("description_chars"),
    )


def stream_clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean complaints as they arrive and deduplicate them across batches."""
    job = ProcessedComplaintsJob(spark, get_output_folder(spark, "streamed_complaints"))
    return _replay_and_get_result(job, Mart(spark, data_dir).raw(COMPLAINTS))


def stream_fact_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the complaint fact table between refreshes, using the stored dimensions' surrogate keys."""
    mart = Mart(spark, data_dir)
    dimensions = mart.star(DIM_VEHICLE, DIM_LOCATION)
    job = ComplaintFactJob(
        spark, get_output_folder(spark, "live_complaint_fact"), *dimensions
    )
    return _replay_and_get_result(job, mart.raw(COMPLAINTS))


def stream_weekly_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly complaint counts per component, including arbitrarily late data."""
    job = WeeklyComplaintsJob(spark, get_output_folder(spark, "weekly_complaints"))
    return _replay_and_get_result(
        job, _read_complaints_without_description(spark, data_dir)
    )


def stream_vehicle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each vehicle and component with five complaints in thirty days."""
    job = VehicleAlertsJob(spark, get_output_folder(spark, "vehicle_alerts"))
    return _replay_and_get_result(
        job, _read_complaints_without_description(spark, data_dir)
    )


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live station counts by state, fuel type and current status."""
    job = StationStatusJob(spark, get_output_folder(spark, "station_status"))
    return _replay_and_get_result(job, Mart(spark, data_dir).raw(STATION_UPDATES))
