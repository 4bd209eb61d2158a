"""Coordinates and distances on a spherical Earth. All angles are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.columns import ColumnOrName, to_column
from stormledger.functions.numbers import clamp

EARTH_RADIUS_KM = 6371


def great_circle_km(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Compute the great-circle distance between two non-null points using the haversine formula."""
    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    hav_lat = _haversine(latitude_a, latitude_b)
    hav_lon = _haversine(longitude_a, longitude_b)
    # Clamp because floating-point error can push the sum slightly outside [0, 1].
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(clamp(hav_lat + cos_lat_product * hav_lon, 0.0, 1.0)))
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def position_km(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Return Cartesian x, y and z, with the origin at a corner of the Earth's bounding cube."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return [EARTH_RADIUS_KM * (1 + component) for component in unit_vector]


def _haversine(angle_a: ColumnOrName, angle_b: ColumnOrName) -> Column:
    return F.sin(F.radians(to_column(angle_b) - to_column(angle_a)) / 2) ** 2
