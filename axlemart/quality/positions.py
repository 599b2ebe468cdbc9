"""Detect invalid or outlying station coordinates that would distort the fact table's mean positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from axlemart.functions.geo import km_to_chord, sphere_point, valid_coordinates
from axlemart.operators.cleaning import drop_null_keys, normalize_keys
from axlemart.operators.grid import squared_distance
from axlemart.operators.joins import lookup
from axlemart.operators.ordering import compute_exact_medians
from axlemart.storage.scratch import materialize

TOWN_COLUMNS = ("state", "city")
COORDINATE_COLUMNS = ("latitude", "longitude")

# With fewer positions than this, a single outlier can distort the median.
MIN_TOWN_POSITIONS = 3


def compute_town_centres(positions_df: DataFrame) -> DataFrame:
    """Compute the median of each town's valid coordinates as ``town_latitude`` and ``town_longitude``."""
    valid_df = drop_null_keys(positions_df, TOWN_COLUMNS).filter(valid_coordinates())
    histogram_df = (
        valid_df.unpivot(TOWN_COLUMNS, COORDINATE_COLUMNS, "axis", "value")
        .groupBy(*TOWN_COLUMNS, "axis", "value")
        .count()
    )
    medians_df = compute_exact_medians(
        histogram_df, [*TOWN_COLUMNS, "axis"], "value", "count", "median"
    )
    pivot_exprs = [
        expr(f"min(IF(axis = '{axis}', median, NULL)) AS town_{axis}")
        for axis in COORDINATE_COLUMNS
    ]
    eligible_towns_df = (
        valid_df.groupBy(*TOWN_COLUMNS)
        .count()
        .filter(col("count") >= MIN_TOWN_POSITIONS)
    )
    return (
        medians_df.groupBy(*TOWN_COLUMNS)
        .agg(*pivot_exprs)
        .join(eligible_towns_df, list(TOWN_COLUMNS), "left_semi")
    )


def find_misplaced_positions(
    stations_df: DataFrame, town_radius_km: float = 100
) -> DataFrame:
    """Return positions with a ``problem``: ``swapped``, ``out_of_range``, ``zero`` or ``far_from_town``."""
    geocoded_df = drop_null_keys(stations_df, COORDINATE_COLUMNS).select(
        "id", *TOWN_COLUMNS, *COORDINATE_COLUMNS
    )
    positions_df = materialize(
        normalize_keys(geocoded_df, TOWN_COLUMNS, strip=False).distinct(), "positions"
    )
    centre = sphere_point("town_latitude", "town_longitude")

    def is_within_radius(latitude: str, longitude: str) -> Column:
        squared_chord = squared_distance(sphere_point(latitude, longitude), centre)
        return valid_coordinates(latitude, longitude) & (
            squared_chord <= km_to_chord(town_radius_km) ** 2
        )

    problem = (
        when(col("plausible"), None)
        .when(is_within_radius("longitude", "latitude"), "swapped")
        .when(~valid_coordinates(), "out_of_range")
        .when((col("latitude") == 0) & (col("longitude") == 0), "zero")
        .when(~col("plausible"), "far_from_town")
    )
    return (
        lookup(
            positions_df,
            materialize(compute_town_centres(positions_df), "towns"),
            TOWN_COLUMNS,
        )
        .withColumn("plausible", is_within_radius("latitude", "longitude"))
        .select(*positions_df.columns, problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )
