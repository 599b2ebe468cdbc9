"""Streaming jobs that process station updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct
from pyspark.sql.streaming import DataStreamWriter

from axlemart.incremental.keyed import BUCKET_COLUMN
from axlemart.incremental.stations import station_versions
from axlemart.streaming.base import StreamJob


class StationStatusJob(StreamJob):
    """Counts stations by the state, fuel type and status of their latest version.

    When a station leaves a group, the group's latest update time may decrease, which a running aggregate
    cannot handle. Aggregates are therefore stored per station ID bucket, and each batch recomputes them for
    the affected buckets.
    """

    GROUP = ("state", "fuel_type", "status_code")
    _COLUMNS = (
        "state string, fuel_type string, status_code string, station_count bigint, "
        "last_updated_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._stations = self._table("stations", ["id"], bucket_by=["id"])
        self._counts = self._table("counts", ["bucket"])

    def result(self) -> DataFrame:
        """Return the station count and latest update time for each group."""
        bucket_counts = self._rows_or_empty(
            self._counts, f"groups array<struct<{self._COLUMNS}>>"
        )
        aggregates = F.sum("station_count").alias("station_count"), F.max(
            "last_updated_at"
        ).alias("last_updated_at")
        return (
            bucket_counts.select(inline("groups")).groupBy(*self.GROUP).agg(*aggregates)
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        latest_version = F.max(struct("updated_at", "fetched_at", *self.GROUP)).alias(
            "version"
        )
        current_stations = (
            station_versions(stream)
            .groupBy("id")
            .agg(latest_version)
            .select("id", "version.*")
        )
        return self._for_each_batch(current_stations, self._store)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        affected_bucket_rows = self._stations.read_near(
            self._stations.upsert(batch_id, updates), before=batch_id + 1
        )
        aggregates = count("*").alias("station_count"), F.max("updated_at").alias(
            "last_updated_at"
        )
        counts = affected_bucket_rows.groupBy(
            col(BUCKET_COLUMN).alias("bucket"), *self.GROUP
        ).agg(*aggregates)
        groups = collect_list(struct(*counts.columns[1:])).alias(
            "groups"
        )  # Small: keys are low-cardinality codes
        self._counts.upsert(batch_id, counts.groupBy("bucket").agg(groups))
