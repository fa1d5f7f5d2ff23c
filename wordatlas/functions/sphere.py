"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def valid_latitude(lat: Column) -> Column:
    """Check that latitude is in [-90, 90]. NaN fails because Spark orders it above all numbers."""
    return lat.between(-90.0, 90.0)


def valid_longitude(lon: Column) -> Column:
    return lon.between(-180.0, 180.0)


def in_range(lat: Column, lon: Column) -> Column:
    return valid_latitude(lat) & valid_longitude(lon)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine great-circle distance, which is exactly 0 for identical points."""
    hav_lat = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    hav_lon = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    return chord_to_arc_km(
        2 * sqrt(hav_lat + cos(radians(lat_a)) * cos(radians(lat_b)) * hav_lon)
    )


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord / 2, lit(1.0)))


def to_cartesian(
    lat: Column | str, lon: Column | str, radius: float = 1.0
) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z``, which are continuous at the antimeridian and poles."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    xy_radius = radius * cos(lat_rad)
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": radius * sin(lat_rad),
    }


def to_geographic(x: Column, y: Column, z: Column) -> dict[str, Column]:
    """Convert Cartesian coordinates to ``lat`` and ``lon``."""
    return {"lat": degrees(atan2(z, hypot(x, y))), "lon": degrees(atan2(y, x))}
