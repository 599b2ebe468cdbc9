"""Current and historical station tables, built from updates that may be late, out of order or duplicated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    timestamp_diff,
)

from axlemart.functions.names import ascending
from axlemart.incremental.keyed import KeyedTable
from axlemart.incremental.merging import merge_versions
from axlemart.operators.cleaning import clean_values, drop_null_keys
from axlemart.operators.ordering import with_adjacent_value
from axlemart.operators.ranking import first_per_key
from axlemart.operators.staging import stage
from axlemart.vehicles.recipe import RETIRED, STAGED_STATIONS

TRACKED_CODES = ("status_code", "access_code")

_SECONDS_PER_DAY = 24 * 60 * 60
_VERSIONS_SPEC = replace(
    STAGED_STATIONS,
    columns=("id", *STAGED_STATIONS.columns, "access_code", "updated_at", "fetched_at"),
    keys=(*STAGED_STATIONS.keys, "access_code"),
)


def station_versions(raw_df: DataFrame) -> DataFrame:
    """Normalize raw station records. ``fetched_at`` is null for records from the initial snapshot."""
    if "fetched_at" not in raw_df.columns:
        raw_df = raw_df.withColumn("fetched_at", lit(None).cast("timestamp_ntz"))
    versions_df = stage(clean_values(raw_df), _VERSIONS_SPEC)
    return versions_df.withColumn(
        "updated_at", col("updated_at").try_cast("timestamp_ntz")
    )  # String in JSON sources


def _latest_first_order(tiebreaker_cols: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_last("updated_at"),
        desc_nulls_last("fetched_at"),
        *ascending(tiebreaker_cols),
    ]


class StationTable:
    """A table holding the latest version of each station.

    Retired stations are soft-deleted so that a late-arriving older version cannot reactivate them.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = KeyedTable(spark, table_dir, ["id"])

    def next_batch(self) -> int:
        """Return the batch ID for the next merge."""
        return self._table.next_batch()

    def merge(self, batch_id: int, raw_df: DataFrame) -> None:
        """Merge the initial snapshot or any number of incremental extracts."""
        versions_df = station_versions(raw_df).drop("access_code")
        merge_versions(
            self._table,
            batch_id,
            versions_df,
            _latest_first_order(STAGED_STATIONS.columns),
        )

    def current(self) -> DataFrame:
        """Return the stations that are not retired."""
        return (
            self._table.read()
            .filter(~col("status_code").eqNullSafe(RETIRED))
            .drop("fetched_at")
        )


def build_status_periods(
    versions_df: DataFrame, tracked_cols: Sequence[str] = TRACKED_CODES
) -> DataFrame:
    """Build an SCD Type 2 table with one row per period in which a station's ``tracked_cols`` are unchanged."""
    timestamped_df = drop_null_keys(versions_df, ["updated_at"])
    states_df = first_per_key(
        timestamped_df, ["id", "updated_at"], _latest_first_order(tracked_cols)
    ).select(
        "id",
        col("updated_at").alias("valid_from"),
        struct(*tracked_cols).alias("codes"),
    )
    changes_df = with_adjacent_value(
        states_df, ["id"], "valid_from", "codes", "previous", step=-1
    ).filter("NOT codes <=> previous")
    periods_df = with_adjacent_value(
        changes_df.drop("previous"),
        ["id"],
        "valid_from",
        "valid_from",
        "valid_to",
        step=1,
    )
    return periods_df.select(
        "id",
        "valid_from",
        "valid_to",
        "codes.*",
        isnull("valid_to").alias("is_current"),
    )


def summarize_status_transitions(versions_df: DataFrame) -> DataFrame:
    """Return the transition count and mean days before the transition for each pair of statuses."""
    periods_df = build_status_periods(versions_df, ["status_code"])
    next_periods_df = periods_df.selectExpr(
        "id", "valid_from AS valid_to", "status_code AS next_status_code"
    )
    duration_days = (
        timestamp_diff("SECOND", "valid_from", "valid_to") / _SECONDS_PER_DAY
    )
    return (
        periods_df.join(next_periods_df, ["id", "valid_to"])
        .groupBy("status_code", "next_status_code")
        .agg(count("*").alias("transitions"), avg(duration_days).alias("mean_days"))
    )
