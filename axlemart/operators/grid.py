"""A cubic grid index over ``x``, ``y``, ``z`` point structs that turns proximity search into an equi-join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, struct

AXES = ("x", "y", "z")

# Per-axis resolution ratio between consecutive grid levels. A power of two keeps cells nested.
GRID_RATIO = 4


def build_point(coordinate_fn: Callable[[str], Column]) -> Column:
    """Build a point struct from its coordinate on each axis."""
    return struct(*[coordinate_fn(axis).alias(axis) for axis in AXES])


def squared_length(component_fn: Callable[[str], Column]) -> Column:
    """Return the squared length of a vector, given its component on each axis."""
    x, y, z = map(component_fn, AXES)
    return x * x + y * y + z * z


def squared_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two points."""
    return squared_length(lambda axis: a[axis] - b[axis])


def point_to_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell that contains a point."""
    return build_point(lambda axis: floor(point[axis] / cell_size))


def explode_nearby_cells(
    df: DataFrame, low: Column, high: Column, radius: Column, cell_size: Column
) -> DataFrame:
    """Emit one row per ``cell`` intersecting the bounding box from ``low`` to ``high``, expanded by ``radius``."""
    for axis in AXES:
        indices = sequence(
            floor((low[axis] - radius) / cell_size),
            floor((high[axis] + radius) / cell_size),
        )
        df = df.withColumn(f"_{axis}", explode(indices))
    return df.withColumn("cell", build_point(lambda axis: col(f"_{axis}"))).drop(
        "_x", "_y", "_z"
    )
