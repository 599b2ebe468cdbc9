"""Exact nearest-neighbour search for points on a sphere, in a fixed number of passes.

1. Points with the same coordinates are deduplicated into one *location*.
2. Adjacent locations along a Z-order curve give a search radius that contains the nearest neighbour.
3. Each location probes the finest grid whose cells cover that radius, which takes at most eight cells.

Locations in dense regions get a small radius and thus a fine grid. Each cell of any grid is therefore probed
by a bounded number of locations, and the join stays linear regardless of spatial skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lead,
    least,
    lit,
    log,
    spark_partition_id,
    sqrt,
    struct,
)

from axlemart.functions.geo import chord_to_km, sphere_point, z_order
from axlemart.operators.grid import (
    GRID_RATIO,
    point_to_cell,
    squared_distance,
    explode_nearby_cells,
)
from axlemart.operators.joins import lookup, sparse_lookup
from axlemart.operators.tuning import one_task_each
from axlemart.storage.scratch import materialize

_Z_ORDER_OFFSETS = (-2, -1, 1, 2)
_SPHERE_DIAMETER = 2.0
_ROUNDING_MARGIN = 1e-15


def find_nearest_neighbours(
    points: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each point's ``nearest_id`` and ``distance_km`` within its group, with no distance limit.

    Both are null if the group has no other point. ``points`` must have a unique ``id``, a valid ``latitude``
    and ``longitude``, and the ``group_cols`` columns.
    """
    if not group_cols:
        return find_nearest_neighbours(
            points.withColumn("_group", lit(0)), ["_group"]
        ).drop("_group")
    location_cols = [*group_cols, "latitude", "longitude"]
    points = materialize(points.select("id", *location_cols), "points")
    locations = points.groupBy(*location_cols).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    locations = materialize(_with_search_radius(locations, group_cols), "spots")

    shared_locations = locations.filter("first_id < last_id").select(
        *location_cols, "first_id", "last_id"
    )
    colocated = lookup(
        points, materialize(shared_locations, "shared-spots"), location_cols, "inner"
    ).selectExpr(
        "id",
        *group_cols,
        "IF(id = first_id, last_id, first_id) AS nearest_id",
        "0D AS distance_km",
    )
    singletons = locations.filter("first_id = last_id").withColumnRenamed(
        "first_id", "id"
    )
    singleton_matches = singletons.select("id", *group_cols).join(
        _find_nearest_within_radius(singletons, locations, group_cols), "id", "left"
    )
    return colocated.unionByName(singleton_matches)


def _with_search_radius(locations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each location's ``point`` and a search ``radius`` that contains another location, if one exists."""
    order_by = ["curve", "latitude", "longitude"]
    window = Window.partitionBy("block", *group_cols).orderBy(*order_by)
    neighbours = {
        f"beside_{index}": lead("point", offset).over(window)
        for index, offset in enumerate(_Z_ORDER_OFFSETS)
    }
    min_distance = sqrt(
        least(*[squared_distance(col("point"), col(name)) for name in neighbours])
    )
    return (
        locations.withColumns({"point": sphere_point(), "curve": z_order()})
        .repartitionByRange(*group_cols, *order_by)
        .withColumn("block", spark_partition_id())
        .transform(one_task_each, "block")
        .withColumns(neighbours)
        .withColumn(
            "radius", coalesce(min_distance, lit(_SPHERE_DIAMETER)) + _ROUNDING_MARGIN
        )
        .select(*locations.columns, "point", "radius")
    )


def _find_nearest_within_radius(
    singletons: DataFrame, locations: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find the nearest other location within the search radius of each single-point location."""
    point = col("point")
    radius = col("radius")
    cell_size = col("side")
    covering_cell_size = F.pow(
        lit(GRID_RATIO), ceil(log(float(GRID_RATIO), radius * 2))
    )
    cells = explode_nearby_cells(
        singletons.withColumn("side", covering_cell_size),
        point,
        point,
        radius,
        cell_size,
    )
    probes = materialize(
        cells.select("id", *group_cols, "point", "radius", "side", "cell"), "probes"
    )

    # Index each location only at the grid levels that its group probes, of which there are fewer than 30.
    grids = materialize(
        probes.groupBy(*group_cols).agg(collect_set("side").alias("sides")), "grids"
    )
    candidates = (
        lookup(
            locations.select(*group_cols, "first_id", "point"),
            grids,
            group_cols,
            "inner",
        )
        .select(
            *group_cols,
            col("first_id").alias("nearest_id"),
            point.alias("other"),
            explode("sides").alias("side"),
        )
        .withColumn("cell", point_to_cell(col("other"), cell_size))
    )
    return (
        sparse_lookup(candidates, probes, [*group_cols, "side", "cell"])
        .withColumn("chord", sqrt(squared_distance(point, col("other"))))
        .filter("nearest_id != id AND chord <= radius")
        .groupBy("id")
        .agg(F.min(struct("chord", "nearest_id")).alias("best"))
        .select(
            "id", "best.nearest_id", chord_to_km(col("best.chord")).alias("distance_km")
        )
    )
