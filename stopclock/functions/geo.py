"""Geospatial expressions on a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Return whether coordinates are in range and not the (0, 0) placeholder."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = sin(radians(lat_b - lat_a) / 2)
    lon_term = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred, Earth-fixed (ECEF) x, y and z coordinates in metres.

    A grid over these coordinates has no discontinuity at the poles or the antimeridian.
    """
    xy_radius = EARTH_RADIUS_M * cos(radians(lat))
    return (
        xy_radius * cos(radians(lon)),
        xy_radius * sin(radians(lon)),
        EARTH_RADIUS_M * sin(radians(lat)),
    )


def grid_cell_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid cell index for a latitude or longitude."""
    return floor(degrees * cells_per_degree).cast("int")
