"""Streaming jobs that process raw complaints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from axlemart.functions.calendar import week_start
from axlemart.incremental.merging import recompute_groups
from axlemart.operators.cleaning import clean_values, drop_null_keys
from axlemart.operators.joins import null_safe_join
from axlemart.operators.sets import create_local_table
from axlemart.operators.staging import stage
from axlemart.operators.star import aggregate_by_natural_keys, add_foreign_keys
from axlemart.reports.trends import first_alerts, get_first_received_dates
from axlemart.storage import paths
from axlemart.storage.scratch import materialize
from axlemart.streaming.base import StreamJob, deduplicate_stream
from axlemart.vehicles.recipe import (
    DIM_LOCATION,
    DIM_VEHICLE,
    FACT_COMPLAINTS,
    HAS_CASUALTIES_SQL,
    STAGED_COMPLAINTS,
    VEHICLE_COLUMNS,
    complaint_details,
)
from axlemart.vehicles.sources import COMPLAINT_SCHEMA


class ProcessedComplaintsJob(StreamJob):
    """Cleans and deduplicates complaint rows, and appends them to the processed table."""

    def result(self) -> DataFrame:
        """Return the processed table."""
        path = self._path("processed")
        has_files = any(
            name.endswith(".parquet") for name in paths.list_names(self.spark, path)
        )
        return (
            self.spark.read.parquet(path)
            if has_files
            else create_local_table(self.spark, [], COMPLAINT_SCHEMA)
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        new_rows = deduplicate_stream(clean_values(stream))
        return new_rows.writeStream.format("parquet").option(
            "path", self._path("processed")
        )


class ComplaintFactJob(StreamJob):
    """Maintains the complaint fact table, using the surrogate keys of stored dimensions.

    Totals are stored by the vehicle and location natural keys, and surrogate keys are joined at read time.
    As a result, a batch never reads the stored fact table, and the job can continue after a refresh has
    reassigned the dimension keys.
    """

    _BUSINESS_GRAIN = (
        *DIM_VEHICLE.columns,
        *DIM_LOCATION.columns,
        *FACT_COMPLAINTS.attributes,
    )
    _COLUMNS = (
        "make string, model string, model_year bigint, state string, city string, component string, "
        "complaint_count bigint, total_injuries double, total_deaths double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vehicles: DataFrame,
        locations: DataFrame,
    ):
        super().__init__(spark, folder)
        self._dimensions = {DIM_VEHICLE: vehicles, DIM_LOCATION: locations}
        self._fact = self._table("fact", self._BUSINESS_GRAIN)

    def result(self) -> DataFrame:
        """Return the fact table. Vehicles and locations not yet in the dimensions are grouped under a null key."""
        sums = [
            F.sum(measure.name).alias(measure.name)
            for measure in FACT_COMPLAINTS.measures
        ]
        fact_with_keys = add_foreign_keys(
            self._rows_or_empty(self._fact, self._COLUMNS), self._dimensions
        )
        return fact_with_keys.groupBy(*FACT_COMPLAINTS.grain).agg(*sums)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        new_rows = deduplicate_stream(
            clean_values(stream), STAGED_COMPLAINTS.source_columns
        )
        totals = aggregate_by_natural_keys(
            FACT_COMPLAINTS, stage(new_rows, STAGED_COMPLAINTS)
        )
        return self._for_each_batch(totals, self._store)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self._fact.upsert(batch_id, updates)


class WeeklyComplaintsJob(StreamJob):
    """Counts distinct complaints per week and component, updating past weeks when late data arrives."""

    # A complaint counts toward a metric as soon as any of its rows meets that metric's condition.
    COUNTS = {
        "complaints": "true",
        "crash_complaints": "crash",
        "harm_complaints": HAS_CASUALTIES_SQL,
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._weeks = self._table("weeks", ["week_start", "component"])

    def result(self) -> DataFrame:
        """Return the counts per week and component."""
        counts_ddl = ", ".join(f"{name} bigint" for name in self.COUNTS)
        return self._rows_or_empty(
            self._weeks, f"week_start date, component string, {counts_ddl}"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        matched_metrics = array(
            *[when(expr(condition), name) for name, condition in self.COUNTS.items()]
        )
        complaint_metrics = (
            drop_null_keys(
                complaint_details(clean_values(stream)),
                ["complaint_id", "date_received"],
            )
            .select(
                week_start("date_received").alias("week_start"),
                "component",
                "complaint_id",
                explode(matched_metrics).alias("claim"),
            )
            .filter("claim IS NOT NULL")
        )
        weekly_groups = deduplicate_stream(complaint_metrics).groupBy(*self._weeks.keys)
        counts = weekly_groups.agg(
            *[count_if(col("claim") == name).alias(name) for name in self.COUNTS]
        )
        return self._for_each_batch(counts, self._store)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self._weeks.upsert(batch_id, updates)


class VehicleAlertsJob(StreamJob):
    """Raises an alert when a vehicle's component receives five complaints within thirty days.

    A late row can create an alert, change its date, or retract it by backdating a complaint. The job
    therefore stores daily counts per group and updates them with deltas. Alerts for the groups affected by
    a batch are recomputed from those counts, whose size is bounded by the number of days regardless of how
    many complaints a vehicle receives.
    """

    GROUP = (*VEHICLE_COLUMNS, "component")
    _COLUMNS = (
        "make string, model string, model_year bigint, component string, alert_date date, "
        "window_complaints bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._receipts = self._table(
            "receipts", [*self.GROUP, "complaint_id"], bucket_by=["complaint_id"]
        )
        self._days = self._table(
            "days", [*self.GROUP, "date_received"], bucket_by=self.GROUP
        )
        self._alerts = self._table("alerts", self.GROUP)

    def result(self) -> DataFrame:
        """Return each alert's first date and the complaint count for the window ending on that date."""
        return self._rows_or_empty(self._alerts, self._COLUMNS)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        received_dates = get_first_received_dates(
            complaint_details(clean_values(stream)), self.GROUP
        )
        return self._for_each_batch(received_dates, self._store)

    def _store(self, received_dates: DataFrame, batch_id: int) -> None:
        updates = self._receipts.upsert(batch_id, received_dates)
        day_keys = self._days.keys
        total_count = F.sum("count").alias("count")
        deltas = updates.select(*day_keys, lit(1).alias("count"))
        if (
            previous_dates := self._receipts.read_near(updates, before=batch_id)
        ) is not None:
            superseded = null_safe_join(
                previous_dates, updates, self._receipts.keys, "left_semi"
            )
            deltas = deltas.union(superseded.select(*day_keys, lit(-1)))
            deltas = materialize(
                deltas.groupBy(*day_keys).agg(total_count).filter("count != 0"), "moves"
            )
            prior_counts = null_safe_join(
                self._days.read_near(deltas, before=batch_id),
                deltas,
                day_keys,
                "left_semi",
            )
            deltas = deltas.union(prior_counts.select(*day_keys, "count"))
        updated_days = self._days.upsert(
            batch_id, deltas.groupBy(*day_keys).agg(total_count)
        )
        daily_counts = self._days.read_near(updated_days, before=batch_id + 1)
        recompute_groups(
            self._alerts,
            batch_id,
            updated_days,
            daily_counts,
            partial(first_alerts, keys=self.GROUP),
        )
