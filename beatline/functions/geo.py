"""Points are pairs of DOUBLE columns in degrees; distances are kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatline.functions._col import as_col

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere: 2R*asin(sqrt(a)), a capped at 1.

    NULL in any coordinate gives NULL. Works on plain columns and on
    lambda variables inside higher-order functions.
    """
    p1, p2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(as_col(lon2)) - F.radians(as_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def is_located(lat="lat", lon="lon") -> Column:
    """Both coordinates present and non-zero; one zero coordinate fails."""
    lat, lon = as_col(lat), as_col(lon)
    return lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)
