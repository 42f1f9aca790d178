"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def geo_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return a ``(lat, lng)`` struct in degrees, or null if either coordinate is null."""
    lat, lng = F.col(latitude), F.col(longitude)
    return F.when(
        lat.isNotNull() & lng.isNotNull(), F.struct(lat.alias("lat"), lng.alias("lng"))
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two points, or null if either is null."""
    lat_term = F.pow(F.sin(F.radians(end["lat"] - start["lat"]) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(end["lng"] - start["lng"]) / 2), 2)
    haversine = (
        lat_term
        + F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"])) * lng_term
    )
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return F.when(
        start.isNotNull() & end.isNotNull(),
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)),
    )
