"""Geospatial functions using a spherical Earth model. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    struct,
)

EARTH_RADIUS_KM = 6371.0


def valid_coordinates(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Return true where both latitude and longitude are within their valid ranges."""
    return col(lat_col).between(-90, 90) & col(lon_col).between(-180, 180)


def sphere_point(
    lat_col: str = "latitude", lon_col: str = "longitude", radius: float = 1.0
) -> Column:
    """Convert to a Cartesian ``(x, y, z)`` struct, avoiding discontinuities at the poles and antimeridian."""
    lat_rad = radians(lat_col)
    lon_rad = radians(lon_col)
    axes = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return struct(*[(value * radius).alias(axis) for axis, value in axes.items()])


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    return asin(least(chord / 2, lit(1.0))) * (2 * EARTH_RADIUS_KM)


def z_order(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Return the Z-order (Morton) code at about 2 cm resolution. Nearby points usually sort together."""

    def spread_bits(name: str) -> Column:
        quantized = floor((col(name) + 180) * ((2**31 - 1) / 360))
        return conv(F.bin(quantized), 4, 10).cast(
            "bigint"
        )  # Parsing bits as base 4 interleaves zeros

    return spread_bits(lat_col) * 2 + spread_bits(lon_col)
