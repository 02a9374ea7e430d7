"""Great-circle geometry as native column arithmetic.

Distances use the haversine formula on a sphere of radius 6371 km.  All
expressions are built-in Spark functions, so they are code-generated and
never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees.

    h = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2) and d = 2R·atan2(√h, √(1−h)).
    h is clamped into [0, 1] so rounding cannot produce NaN; a NULL or NaN
    input gives NULL rather than a clamped (and wrong) distance.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    hc = F.when(h.isNull() | F.isnan(h), F.lit(None)).otherwise(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0)))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(hc), F.sqrt(1 - hc))


def with_distance(df, lat1: str, lon1: str, lat2: str, lon2: str, name: str = "distance_km"):
    """Add the great-circle distance in km between two points of each row as ``name``."""
    return df.withColumn(name, haversine_km(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2)))


def canonical_lat_lon(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Map any (lat, lon) in degrees to the same point with lat in [-90, 90], lon in [-180, 180].

    The haversine value of raw angles equals (1 − p1·p2)/2 for the unit
    vectors p of the points, so distances are unchanged; only the canonical
    form is suitable for placing a point in a grid cell.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    x = F.cos(phi) * F.cos(lam)
    y = F.cos(phi) * F.sin(lam)
    z = F.sin(phi)
    clat = F.degrees(F.asin(F.least(F.greatest(z, F.lit(-1.0)), F.lit(1.0))))
    clon = F.degrees(F.atan2(y, x))
    return clat, clon


def min_distance_beyond_latitude_km(delta_deg: Column) -> Column:
    """Lower bound of the distance to any point at least delta_deg of latitude away."""
    return F.lit(EARTH_RADIUS_KM) * F.radians(delta_deg)


def min_distance_beyond_longitude_km(lat_deg: Column, delta_deg: Column) -> Column:
    """Lower bound of the distance from latitude lat_deg to any point delta_deg of longitude away.

    The closest point of a meridian δ away lies at asin(cos φ · sin δ)
    radians (δ ≤ 90°); beyond 90° the pole is closer, which the same
    formula gives with δ capped at 90°.
    """
    d = F.least(delta_deg, F.lit(90.0))
    s = F.least(F.abs(F.cos(F.radians(lat_deg))) * F.sin(F.radians(d)), F.lit(1.0))
    return F.lit(EARTH_RADIUS_KM) * F.asin(s)


HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
