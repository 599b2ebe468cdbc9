"""Record linkage for complaints about the same vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from axlemart.concurrency import map_concurrently
from axlemart.operators.cleaning import select_complete_rows, drop_null_keys
from axlemart.operators.graph import connected_components
from axlemart.operators.joins import lookup, with_group_totals
from axlemart.operators.sets import union_all
from axlemart.storage.scratch import materialize
from axlemart.vehicles.recipe import VEHICLE_COLUMNS

# Complaints are linked if they match on all columns of either key. The second key catches refiled
# complaints whose VIN is missing or mistyped.
LINK_KEYS = (("vin",), (*VEHICLE_COLUMNS, "state", "city", "failure_date", "mileage"))


def link_cases(details_df: DataFrame) -> DataFrame:
    """Assign each complaint the ``case_id`` and ``case_size`` of its connected component."""
    columns = [name for key in LINK_KEYS for name in key]
    complaints_df = materialize(
        drop_null_keys(details_df, ["complaint_id"]).select("complaint_id", *columns),
        "link-keys",
    )

    def build_edges(key: tuple[str, ...]) -> DataFrame:
        # Linking each complaint to the lowest ID for its key connects the group with one edge per row.
        complete_df = select_complete_rows(complaints_df, ["complaint_id", *key])
        id_bounds_df = complete_df.groupBy(*key).agg(
            F.min("complaint_id").alias("anchor"), F.max("complaint_id").alias("latest")
        )
        shared_keys_df = materialize(
            id_bounds_df.filter("anchor < latest"), "shared-keys"
        )
        return lookup(complete_df, shared_keys_df, key, "inner").select(
            "complaint_id", "anchor"
        )

    components_df = connected_components(
        union_all(map_concurrently(complaints_df.sparkSession, build_edges, LINK_KEYS))
    )
    cases_df = with_group_totals(
        components_df,
        ["component"],
        F.min("node").alias("case_id"),
        count("*").alias("case_size"),
    )
    return (
        complaints_df.select("complaint_id")
        .distinct()
        .join(
            cases_df.withColumnRenamed("node", "complaint_id"), "complaint_id", "left"
        )
        .selectExpr(
            "complaint_id",
            "coalesce(case_id, complaint_id) AS case_id",
            "coalesce(case_size, 1) AS case_size",
        )
    )
