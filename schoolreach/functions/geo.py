"""Great-circle and planar distances as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import EARTH_RADIUS_KM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_term(lat1, lon1, lat2, lon2) -> Column:
    """h = sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2), angles given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    return F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km on a sphere: 2R·asin(√h), h capped at 1.

    The cap uses ``when`` rather than ``least`` so that a NULL coordinate
    stays NULL instead of becoming the antipodal distance.
    """
    h = haversine_term(lat1, lon1, lat2, lon2)
    capped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(capped))


def planar_distance(y1, x1, y2, x2) -> Column:
    """Euclidean distance in the coordinates' own units, with no wrap."""
    return F.sqrt(F.pow(_col(y1) - _col(y2), 2) + F.pow(_col(x1) - _col(x2), 2))


def unit_xyz(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian position on the sphere. Chord length grows with arc length,
    so the nearest point by chord is the nearest point on the sphere."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(radius_km)
    return (r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi))
