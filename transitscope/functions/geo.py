"""Great-circle distance, the city-box test and grid cells, as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitscope.config import EARTH_RADIUS_KM, Box


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km on a sphere.

    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2); km = 2 R atan2(sqrt(a), sqrt(1 - a)).
    `a` is clamped to [0, 1] so rounding can never produce the square root of a negative.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    s_lat = F.sin(F.radians(lat2 - lat1) / 2)
    s_lon = F.sin(F.radians(lon2 - lon1) / 2)
    a = s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * s_lon * s_lon
    a = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def in_box(lat, lon, box: Box) -> Column:
    """Strict test on all four sides; null, NaN and 0.0 coordinates fail."""
    lat, lon = _col(lat), _col(lon)
    test = (
        (lat > F.lit(box.min_lat))
        & (lat < F.lit(box.max_lat))
        & (lon > F.lit(box.min_lon))
        & (lon < F.lit(box.max_lon))
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )
    return F.coalesce(test, F.lit(False))


def sq_deg_dist(lat1, lon1, lat2, lon2) -> Column:
    """Squared Euclidean distance in plain degrees, the k-means metric."""
    d_lat = _col(lat1) - _col(lat2)
    d_lon = _col(lon1) - _col(lon2)
    return d_lat * d_lat + d_lon * d_lon


def cell_index(value, cell_deg: float) -> Column:
    """Grid cell number of a coordinate."""
    return F.floor(_col(value) / F.lit(cell_deg)).cast("long")


def radius_cell_sizes(radius_km: float, max_abs_lat: float) -> tuple[float, float]:
    """Cell sizes (lat, lon) in degrees such that any two points less than `radius_km`
    apart, both within `max_abs_lat` of the equator, lie in the same or adjacent cells."""
    ang = radius_km / EARTH_RADIUS_KM
    lat_deg = math.degrees(ang) * (1 + 1e-9)
    cos_max = math.cos(math.radians(min(max_abs_lat, 90.0)))
    ratio = math.sin(ang / 2) / cos_max if cos_max > 0 else 2.0
    lon_deg = 360.0 if ratio >= 1 else math.degrees(2 * math.asin(ratio)) * (1 + 1e-9)
    return lat_deg, lon_deg


def outside_block_km(lat, lat_cell_deg: float, lon_cell_deg: float) -> Column:
    """Lower bound on the distance from a point to anything outside its 3x3 block of cells.

    Anything outside the block differs by at least one cell in latitude (distance at least
    R * dlat) or, within the block's latitude band, by at least one cell in longitude.
    """
    lat = _col(lat)
    lat_bound = EARTH_RADIUS_KM * math.radians(lat_cell_deg)
    band = F.least(F.abs(lat) + F.lit(2 * lat_cell_deg), F.lit(90.0))
    s = F.cos(F.radians(band)) * F.lit(math.sin(math.radians(min(lon_cell_deg, 180.0)) / 2.0))
    lon_bound = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(s, F.lit(1.0)))
    return F.least(F.lit(lat_bound), lon_bound)
