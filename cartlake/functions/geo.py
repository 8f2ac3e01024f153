"""Distances on a spherical Earth, for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column | str, lng_a: Column | str, lat_b: Column | str, lng_b: Column | str
) -> Column:
    """Return the haversine distance in km: exactly 0 for identical points, null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = map(radians, (lat_a, lng_a, lat_b, lng_b))
    sin_half_dlat = sin((lat_b - lat_a) / 2)
    sin_half_dlng = sin((lng_b - lng_a) / 2)
    haversine = F.abs(sin_half_dlat**2 + cos(lat_a) * cos(lat_b) * sin_half_dlng**2)
    # For antipodal points, floating-point error can push the value just above 1, where asin is undefined.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), pi() / 2)


def to_unit_vector(
    lat: Column | str, lng: Column | str
) -> tuple[Column, Column, Column]:
    """Convert coordinates to (x, y, z) on the unit sphere, avoiding edge cases at the poles and the date line."""
    lat, lng = radians(lat), radians(lng)
    return cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)
