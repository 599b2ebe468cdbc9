"""The row-level complaint fact table, used to drill through from the aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from axlemart.concurrency import map_concurrently
from axlemart.operators.ordering import number_rows
from axlemart.operators.star import build_dimension_table, add_foreign_keys
from axlemart.storage.scratch import materialize
from axlemart.vehicles.recipe import DIM_LOCATION, DIM_VEHICLE

DETAIL_FACT = "fact_complaint_details"
_ATTRIBUTES = (
    "component",
    "date_received",
    "record_id",
    "complaint_id",
    "injuries",
    "deaths",
)


def build_detail_fact(
    details: DataFrame, ratings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build one numbered fact row per complaint row.

    Foreign keys match those of the star schema built from the same staged tables.
    """
    # Materialize first, since the dimension builds, hot key detection and range bounds each rescan the rows.
    complaints = materialize(
        details.select(*DIM_VEHICLE.columns, *DIM_LOCATION.columns, *_ATTRIBUTES),
        "details",
    )
    columns = [DIM_VEHICLE.key, DIM_LOCATION.key, *_ATTRIBUTES]
    sources = {DIM_VEHICLE: [complaints, ratings], DIM_LOCATION: [complaints, stations]}
    dim_dfs = map_concurrently(
        complaints.sparkSession,
        lambda dim: build_dimension_table(dim, sources[dim]),
        sources,
    )
    fact_with_keys = add_foreign_keys(complaints, dict(zip(sources, dim_dfs))).select(
        *columns
    )
    return number_rows(fact_with_keys, columns, "complaint_row_key")
