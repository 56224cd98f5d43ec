"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctua.functions import ColumnOrName

EARTH_RADIUS_M = 6_371_000.0


def has_valid_position() -> Column:
    """Return a filter for in-range coordinates, excluding null, NaN and the feed default (0, 0)."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_m(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Return the haversine distance in metres between points in degrees; null if either is null."""
    lat_a_rad = F.radians(latitude_a)
    lat_b_rad = F.radians(latitude_b)
    sin_half_dlat = F.sin((lat_b_rad - lat_a_rad) / 2)
    sin_half_dlon = F.sin((F.radians(longitude_b) - F.radians(longitude_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(lat_a_rad) * F.cos(lat_b_rad) * sin_half_dlon * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_m(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Return Earth-centred (x, y, z) in metres, avoiding antimeridian and pole discontinuities."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(lat_rad)
    return (
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )
