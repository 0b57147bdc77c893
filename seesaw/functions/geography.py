"""Geospatial expressions on structs of ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0


def valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return a coordinate struct, or null unless both coordinates are in range."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return when(
        in_range, struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km: exactly 0 for identical points, and null if either point is null."""

    def haversine(axis: str) -> Column:
        return sin(radians(end[axis] - start[axis]) / 2) ** 2

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
