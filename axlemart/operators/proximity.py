"""Exact single-linkage clustering on the sphere, without all-pairs comparisons in dense regions.

The grid is fine enough that all points in a cell are linked, so only links between cells are needed. Each
cell is summarized by a *box*: its bounding box, point count and a representative point. For two nearby cells:

- if the bounding boxes are farther apart than the link distance, the cells are not linked;
- if the representative points are within the link distance, the cells are linked;
- otherwise, small cells are compared point by point, and dense cells are subdivided and re-evaluated.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from axlemart.functions.geo import km_to_chord, sphere_point
from axlemart.operators import grid
from axlemart.operators.graph import connected_components
from axlemart.operators.joins import lookup
from axlemart.operators.sets import union_all
from axlemart.storage.scratch import materialize

# Maximum number of pairwise point comparisons for a cell pair before it is subdivided.
MAX_DIRECT_COMPARISONS = 4096

# Points are scaled so that cells have side length 1 and the link distance just exceeds the cell diagonal.
_LINK_DISTANCE = math.sqrt(3) * 1.001


def proximity_clusters(
    points: DataFrame,
    distance_km: float,
    group_cols: Sequence[str] = (),
    direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Add a ``cluster`` ID shared by points in a group that are connected by hops of at most ``distance_km``.

    ``points`` must have a unique bigint ``id``, a valid ``latitude`` and ``longitude``, and the ``group_cols``.
    """
    point = sphere_point(radius=_LINK_DISTANCE / km_to_chord(distance_km))
    group_key = struct(*group_cols) if group_cols else lit(0)
    scaled_points = materialize(
        points.withColumns({"point": point, "group": group_key}), "points"
    )
    cells = materialize(_compute_bounding_boxes(scaled_points, depth=0), "cells")

    edges = []
    pairs = _evaluate_pairs(_find_candidate_pairs(cells))
    is_small = col("a.size").cast("double") * col("b.size") <= direct_comparisons
    for depth in itertools.count():
        confirmed_edges = pairs.filter("proven").select("node_a", "node_b")
        unresolved_pairs = pairs.filter("NOT proven").join(
            confirmed_edges, ["node_a", "node_b"], "left_anti"
        )
        edges += [
            confirmed_edges,
            _compare_points(unresolved_pairs.filter(is_small), scaled_points, depth),
        ]
        if unresolved_pairs.filter(~is_small).isEmpty():
            break
        pairs = _evaluate_pairs(
            _subdivide_pairs(unresolved_pairs.filter(~is_small), scaled_points, depth)
        )

    components = cells.select("cell", "box.node").join(
        connected_components(union_all(edges)), "node", "left"
    )
    clusters = materialize(
        components.selectExpr("cell", "coalesce(component, node) AS cluster"),
        "clusters",
    )
    return lookup(
        scaled_points.withColumn("cell", _cell_at_depth(0)), clusters, ["cell"]
    ).select(*points.columns, "cluster")


def _cell_at_depth(depth: int) -> Column:
    """Return a point's grid cell at the given depth. Cells are scoped to the point's group."""
    return struct(
        "group",
        grid.point_to_cell(col("point"), grid.GRID_RATIO**-depth).alias("index"),
    )


def _compute_bounding_boxes(
    points: DataFrame, depth: int, *extra_keys: str
) -> DataFrame:
    """Compute the ``box`` of each ``cell``, where ``node`` is the lowest point ID and ``member`` is that point."""
    point = col("point")
    box = struct(
        "cell",
        count("*").alias("size"),
        F.min("id").alias("node"),
        grid.build_point(lambda axis: min_by(point[axis], "id")).alias("member"),
        grid.build_point(lambda axis: F.min(point[axis])).alias("low"),
        grid.build_point(lambda axis: F.max(point[axis])).alias("high"),
    )
    return (
        points.withColumn("cell", _cell_at_depth(depth))
        .groupBy(*extra_keys, "cell")
        .agg(box.alias("box"))
    )


def _find_candidate_pairs(cells: DataFrame) -> DataFrame:
    """Find pairs of boxes ``a`` and ``b`` that may be within the link distance.

    The join uses a coarser grid, in which each cell contains at most 64 boxes.
    """
    cell_size = lit(grid.GRID_RATIO)
    boxes = cells.select("cell.group", "box")
    exploded_boxes = grid.explode_nearby_cells(
        boxes, col("box.low"), col("box.high"), lit(_LINK_DISTANCE), cell_size
    )
    indexed_boxes = boxes.withColumn(
        "cell", grid.point_to_cell(col("box.member"), cell_size)
    )
    return (
        exploded_boxes.withColumnRenamed("box", "a")
        .join(indexed_boxes.withColumnRenamed("box", "b"), ["group", "cell"])
        .filter("a.node < b.node")
        .selectExpr("a.node AS node_a", "b.node AS node_b", "a", "b")
    )


def _evaluate_pairs(pairs: DataFrame) -> DataFrame:
    """Materialize box pairs within the link distance, flagged ``proven`` if their representative points are too."""
    squared_box_distance = grid.squared_length(
        lambda axis: expr(
            f"greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0D)"
        )
    )
    is_confirmed = _within_link_distance(col("a.member"), col("b.member"))
    return materialize(
        pairs.filter(squared_box_distance <= _LINK_DISTANCE**2).withColumn(
            "proven", is_confirmed
        ),
        "cell-pairs",
    )


def _within_link_distance(a: Column, b: Column) -> Column:
    return grid.squared_distance(a, b) <= _LINK_DISTANCE**2


def _compare_points(pairs: DataFrame, points: DataFrame, depth: int) -> DataFrame:
    """Find linked cell pairs by comparing their points pairwise. The cells must contain few points."""
    point_sets = (
        _get_points_in_cells(pairs, points, depth)
        .groupBy("parent")
        .agg(collect_set("point").alias("content"))
    )
    is_linked = exists(
        "a",
        lambda point_a: exists(
            "b", lambda point_b: _within_link_distance(point_a, point_b)
        ),
    )
    return (
        _expand_box_pairs(pairs, point_sets)
        .filter(is_linked)
        .select("node_a", "node_b")
    )


def _subdivide_pairs(pairs: DataFrame, points: DataFrame, depth: int) -> DataFrame:
    """Replace each pair of dense cells with the pairs of their subcells at the next grid depth."""
    subcells = _compute_bounding_boxes(
        _get_points_in_cells(pairs, points, depth), depth + 1, "parent"
    )
    return _expand_box_pairs(
        pairs, subcells.select("parent", col("box").alias("content"))
    )


def _get_points_in_cells(pairs: DataFrame, points: DataFrame, depth: int) -> DataFrame:
    """Return the points in the cells referenced by ``pairs``, with each point's cell as ``parent``."""
    parent_cells = materialize(
        pairs.select(explode(array("a.cell", "b.cell")).alias("parent")), "open-cells"
    )
    indexed_points = points.select(
        "id", "group", "point", _cell_at_depth(depth).alias("parent")
    )
    return lookup(indexed_points, parent_cells, ["parent"], "left_semi")


def _expand_box_pairs(pairs: DataFrame, cell_contents: DataFrame) -> DataFrame:
    """Replace boxes ``a`` and ``b`` with each matching ``content``, joining their cells on ``parent``."""
    for side in ("a", "b"):
        pairs = pairs.withColumn("parent", col(side)["cell"]).join(
            cell_contents, "parent"
        )
        pairs = pairs.drop(side, "parent").withColumnRenamed("content", side)
    return pairs
