"""Incremental complaint tables that handle late-arriving and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from axlemart.functions.calendar import month_start
from axlemart.functions.names import ascending
from axlemart.incremental.keyed import KeyedTable
from axlemart.incremental.merging import merge_versions, recompute_groups
from axlemart.operators.star import aggregate
from axlemart.storage import paths
from axlemart.storage.scratch import materialize
from axlemart.vehicles.recipe import FACT_COMPLAINTS, VEHICLE_COLUMNS

_GROUP_KEYS = (*VEHICLE_COLUMNS, "component")
_VALUE_COLUMNS = ("complaint_id", *_GROUP_KEYS, "injuries", "deaths")


def _aggregate_totals(records: DataFrame) -> DataFrame:
    return aggregate(records, _GROUP_KEYS, FACT_COMPLAINTS.measures)


class ComplaintTotals:
    """Complaint totals per vehicle and component, counting only the latest version of each record."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._records = KeyedTable(
            spark, paths.join(base_dir, "records"), ["record_id"]
        )
        self._totals = KeyedTable(spark, paths.join(base_dir, "totals"), _GROUP_KEYS)

    def next_batch(self) -> int:
        """Return the batch ID for the next merge.

        If the previous batch committed its records but not its totals, the totals are rebuilt first.
        """
        batch_id = self._records.next_batch()
        if self._totals.next_batch() < batch_id:
            self._totals.replace(batch_id - 1, _aggregate_totals(self._records.read()))
        return batch_id

    def merge(self, batch_id: int, details_df: DataFrame) -> None:
        """Merge a batch of complaints, rewriting totals only for each record's old and new groups."""
        latest_first = [desc_nulls_last("date_added"), *ascending(_VALUE_COLUMNS)]
        versions_df = details_df.select("record_id", "date_added", *_VALUE_COLUMNS)
        affected_df = merge_versions(self._records, batch_id, versions_df, latest_first)
        recompute_groups(
            self._totals,
            batch_id,
            affected_df,
            self._records.read(before=batch_id + 1),
            _aggregate_totals,
        )

    def current(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read()


def _with_partition_columns(details_df: DataFrame, load_number: int) -> DataFrame:
    return details_df.withColumns(
        {"month_start": month_start("date_received"), "load_number": lit(load_number)}
    )


def load_by_month(details_df: DataFrame, table_dir: str, load_number: int) -> DataFrame:
    """Write a load to a table partitioned by month received, and return the full table.

    Each month is subpartitioned by load number, so earlier loads are never rewritten and a rerun
    overwrites only its own partitions.
    """
    df = _with_partition_columns(details_df, load_number)
    # Rebalancing keeps the file count per month low while splitting months too large for one task.
    writer = df.hint("rebalance", "month_start").write.partitionBy(
        "month_start", "load_number"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        table_dir
    )
    return df.sparkSession.read.schema(df.schema).parquet(table_dir)


def backfill_by_month(details_df: DataFrame, table_dir: str) -> DataFrame:
    """Append missing rows to an existing table as its next load, and return the full table.

    The comparison respects duplicate counts and covers only the month partitions present in ``details_df``.
    """
    df = _with_partition_columns(details_df, 0)
    existing_df = df.sparkSession.read.schema(df.schema).parquet(table_dir)
    month_col = col("month_start")
    months = {
        month for (month,) in df.select(month_col).distinct().collect()
    }  # Collects only one row per month
    affected_df = existing_df.filter(
        month_col.isin(months - {None}) | (month_col.isNull() & (None in months))
    )
    missing_df = materialize(
        details_df.exceptAll(affected_df.select(*details_df.columns)), "missing"
    )
    return load_by_month(
        missing_df,
        table_dir,
        (existing_df.agg(F.max("load_number")).first()[0] or 1) + 1,
    )
