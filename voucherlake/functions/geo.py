"""Great-circle distance and the geofence predicate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used by the targeting rules, in kilometres.
EARTH_RADIUS_KM = 6371.0


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
              divisor: float = 100.0) -> Column:
    """Haversine distance in the atan2 form, in kilometres divided by ``divisor``.

    The targeting system measures geofences in km / 100, so ``divisor=100``
    is the default; ``divisor=1`` gives true kilometres. A null or NaN input
    gives a null or NaN distance, which never satisfies a radius check.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    c = F.atan2(F.sqrt(a), F.sqrt(1 - a)) * 2
    dist = c * F.lit(EARTH_RADIUS_KM)
    return dist / F.lit(float(divisor)) if divisor != 1 else dist


def within_radius(distance: Column, radius: Column) -> Column:
    """Inclusive geofence test that fails on null or NaN on either side.

    Spark orders NaN above every number, so an explicit guard keeps a NaN
    radius from accepting every distance.
    """
    return (distance.isNotNull() & radius.isNotNull() & ~F.isnan(distance) & ~F.isnan(radius)
            & (distance <= radius))


def on_sphere(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The place on the unit sphere; two places' products add up to the cosine of the angle between them."""
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def canonical_latitude(lat: Column) -> Column:
    """Latitude of the sphere point that (lat, lon) denotes, in [-90, 90].

    The haversine formula accepts any angle, so a latitude such as 200
    denotes the real point (-20, lon + 180). Spatial bucketing must use that
    point to find every store in range.
    """
    return F.degrees(F.asin(F.sin(F.radians(lat))))


def canonical_longitude(lat: Column, lon: Column) -> Column:
    """Longitude of the sphere point that (lat, lon) denotes, in [-180, 180)."""
    flipped = F.when(F.cos(F.radians(lat)) < 0, lon + 180.0).otherwise(lon)
    return F.pmod(flipped + 180.0, F.lit(360.0)) - 180.0
