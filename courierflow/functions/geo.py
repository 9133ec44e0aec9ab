"""Geographic expressions: great-circle distance and the restaurant grid id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in decimal degrees.

    The haversine term is capped at 1 so that antipodal points and rounding
    noise give pi * R instead of NaN.  A null coordinate gives null.
    """
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_dlon), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def _grid_text(c: Column) -> Column:
    # Two decimals, rounded half-even on the exact binary value, then '.' -> 'p' and '-' -> 'm'.
    return F.translate(F.format_number(c, 2), ".-", "pm")


def restaurant_id_from_position(lat, lon) -> Column:
    """``REST_<lat>_<lon>`` on the 0.01 degree grid, e.g. (10.7766, 106.7012) -> REST_10p78_106p70."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.concat(F.lit("REST_"), _grid_text(lat), F.lit("_"), _grid_text(lon))
