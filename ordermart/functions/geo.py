"""Distances between coordinates given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    lat_a = F.radians(from_lat)
    lat_b = F.radians(to_lat)
    lng_term = F.sin((F.radians(to_lng) - F.radians(from_lng)) / 2) ** 2
    haversine = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * lng_term
    # Clamp to 1: for antipodal points, floating-point error can push the value outside the domain of asin.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
