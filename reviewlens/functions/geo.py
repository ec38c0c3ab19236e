"""Distances and grid cells on a spherical Earth.

Grids use 3D Cartesian coordinates, where a search radius defines a Euclidean ball and neither
the poles nor the antimeridian need special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Pads the cell search radius so floating-point error cannot exclude a point on the boundary.
_TOLERANCE_M = 0.001


def on_globe() -> Column:
    """Check that ``latitude`` and ``longitude`` are both non-null and within range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance in metres between two points given in degrees."""
    sin_half_dlat = sin((radians(lat_b) - radians(lat_a)) / 2)
    sin_half_dlon = sin((radians(lon_b) - radians(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return asin(least(sqrt(haversine), lit(1.0))) * (2 * EARTH_RADIUS_M)


def chord_m(arc_m: Column) -> Column:
    """Convert a great-circle distance to a straight-line chord length, in metres."""
    half_angle = least(arc_m / (2 * EARTH_RADIUS_M), lit(math.pi / 2))
    return sin(half_angle) * (2 * EARTH_RADIUS_M)


def cartesian_columns() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to ``x``, ``y`` and ``z`` columns in metres."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = cos(latitude) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": sin(latitude) * EARTH_RADIUS_M,
    }


def cell(cell_size_m: Column | float) -> Column:
    """Return the three indexes of the cubic grid cell containing the point ``x, y, z``."""
    return array(*(floor(col(axis) / cell_size_m) for axis in AXES))


def cell_indexes_in_range(
    axis: str, radius_m: Column | float, cell_size_m: Column | float
) -> Column:
    """Return the indexes along one axis of cells that may contain a point within the radius."""
    position = col(axis)
    padded_radius = radius_m + _TOLERANCE_M
    return sequence(
        floor((position - padded_radius) / cell_size_m),
        floor((position + padded_radius) / cell_size_m),
    )
