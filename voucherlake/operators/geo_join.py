"""Spatial range join between points and circular geofences on a lat/lon grid.

Spark has no spatial index, so the join is an equi-join on grid cells: each
store is exploded into the cells that its circle can touch, each event maps
to exactly one cell, and the exact haversine test runs only on pairs that
share a cell. The grid covers the whole sphere:

* a circle's latitude span is its angular radius; its longitude span is the
  cap's exact half-width ``asin(sin r / cos lat)``, so it widens with latitude;
* a circle that reaches a pole covers every longitude cell of its rows;
* longitude cells wrap around the antimeridian;
* out-of-range coordinates (e.g. latitude 200) are bucketed by the real point
  of the sphere they denote, which is the point the haversine formula uses.

A store row grows by the number of cells its circle touches, which is
independent of the number of events, so the exploded side stays small
relative to the events it is joined with.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlake.functions.geo import EARTH_RADIUS_KM, canonical_latitude, canonical_longitude
from voucherlake.session import checkpoint_root, remove_checkpoint

# Slack added to every angular radius so that rounding never drops a cell.
_SLACK_DEG = 1e-6
# Smallest cell edge, in degrees, whatever the radii.
_MIN_CELL_DEG = 1e-3
# The nearest-site search halves the cube around the earth at most so often; parts are then about 200 m wide.
_FINEST = 16
_AXES = ["_x", "_y", "_z"]
# Up to so many cubes are sent to every task.
_FEW_CUBES = 100_000


@dataclass(frozen=True)
class Grid:
    """A regular grid of ``cell_deg`` x ``cell_deg`` degree cells."""

    cell_deg: float

    @property
    def n_lat(self) -> int:
        return int(math.ceil(180.0 / self.cell_deg))

    @property
    def n_lon(self) -> int:
        return int(math.ceil(360.0 / self.cell_deg))

    def lat_index(self, lat: Column) -> Column:
        idx = F.floor((lat + 90.0) / self.cell_deg)
        return F.least(F.greatest(idx, F.lit(0)), F.lit(self.n_lat - 1)).cast("long")

    def lon_index(self, lon: Column) -> Column:
        return F.pmod(F.floor((lon + 180.0) / self.cell_deg), F.lit(self.n_lon)).cast("long")

    def cell_id(self, lat_idx: Column, lon_idx: Column) -> Column:
        return lat_idx * F.lit(self.n_lon) + lon_idx


def angular_radius_deg(radius_km: Column) -> Column:
    """Angular radius in degrees of a circle of ``radius_km`` on the earth."""
    return F.degrees(radius_km / F.lit(EARTH_RADIUS_KM))


def grid_for_radii(max_radius_km: float | None) -> Grid:
    """A grid whose cells are a quarter of the largest geofence radius on a side.

    Smaller cells fit the circles more tightly (fewer candidate pairs) at the
    cost of more cells per store; a quarter radius keeps a store under about
    a hundred cells.
    """
    if max_radius_km is None or not math.isfinite(max_radius_km) or max_radius_km <= 0:
        return Grid(1.0)
    deg = math.degrees(max_radius_km / EARTH_RADIUS_KM)
    return Grid(min(max(deg / 4.0, _MIN_CELL_DEG), 90.0))


def point_cell(df: DataFrame, lat: str, lon: str, grid: Grid, name: str = "cell_id") -> DataFrame:
    """Add the cell of each point; null where a coordinate is null or NaN."""
    la, lo = F.col(lat), F.col(lon)
    ok = la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
    clat, clon = canonical_latitude(la), canonical_longitude(la, lo)
    return df.withColumn(name, F.when(ok, grid.cell_id(grid.lat_index(clat), grid.lon_index(clon))))


def circle_cells(df: DataFrame, lat: str, lon: str, radius_km: Column, grid: Grid,
                 name: str = "cell_id") -> DataFrame:
    """Explode each circle into one row per grid cell it can touch.

    Rows with a null or NaN centre or radius, or a negative radius, touch
    nothing and are dropped.
    """
    la, lo = F.col(lat), F.col(lon)
    ok = (la.isNotNull() & lo.isNotNull() & radius_km.isNotNull()
          & ~F.isnan(la) & ~F.isnan(lo) & ~F.isnan(radius_km) & (radius_km >= 0))
    r_deg = angular_radius_deg(radius_km) + _SLACK_DEG
    clat = canonical_latitude(la)
    clon = canonical_longitude(la, lo)
    lat_lo, lat_hi = clat - r_deg, clat + r_deg
    reaches_pole = (lat_hi >= 90.0) | (lat_lo <= -90.0) | (r_deg >= 90.0)
    ratio = F.sin(F.radians(F.least(r_deg, F.lit(90.0)))) / F.cos(F.radians(clat))
    half_lon = F.when(reaches_pole | (ratio >= 1.0), F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)) + _SLACK_DEG)
    n_lon = grid.n_lon
    lat_first = grid.lat_index(F.greatest(lat_lo, F.lit(-90.0)))
    lat_last = grid.lat_index(F.least(lat_hi, F.lit(90.0)))
    lon_first = F.floor((clon - half_lon + 180.0) / grid.cell_deg).cast("long")
    lon_last = F.floor((clon + half_lon + 180.0) / grid.cell_deg).cast("long")
    all_lon = (half_lon >= 180.0) | (lon_last - lon_first + 1 >= n_lon)
    lon_cells = F.when(all_lon, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.array_distinct(F.transform(F.sequence(lon_first, lon_last), lambda x: F.pmod(x, F.lit(n_lon)))))
    return (df.filter(ok)
            .withColumn("_lat_cell", F.explode(F.sequence(lat_first, lat_last)))
            .withColumn("_lon_cell", F.explode(lon_cells))
            .withColumn(name, grid.cell_id(F.col("_lat_cell"), F.col("_lon_cell")))
            .drop("_lat_cell", "_lon_cell"))


def _cube_columns(df: DataFrame, lat: str, lon: str, level: int) -> DataFrame:
    """Add ``_x``, ``_y`` and ``_z``, the cube of each place on the unit sphere.

    The cube around the sphere is cut into ``2 ** level`` parts along each
    axis, so that neither poles nor the antimeridian are special.
    """
    la, lo, n = F.radians(lat), F.radians(lon), 1 << level
    index = lambda v: F.least(F.floor((v + 1.0) * (n / 2)), F.lit(n - 1)).cast("int")
    return df.withColumns({"_x": index(F.cos(la) * F.cos(lo)), "_y": index(F.cos(la) * F.sin(lo)), "_z": index(F.sin(la))})


def _site_level(sites: DataFrame) -> int:
    """The coarsest level at which sites mostly have a cube to themselves: 1.25 in each, as seen from a site."""
    cube = lambda level: F.struct(F.lit(level).alias("level"), *[F.shiftright(a, _FINEST - level).alias(a) for a in _AXES])
    shared = _cube_columns(sites, "_slat", "_slon", _FINEST).select(
        F.inline(F.array(*[cube(level) for level in range(1, _FINEST + 1)]))).groupBy("level", *_AXES).count()
    crowd = shared.groupBy("level").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("sites"))
    return min((r["level"] for r in crowd.filter("sites <= 1.25").collect()), default=_FINEST)


def nearest_points(points: DataFrame, sites: DataFrame, key: str = "event_id") -> DataFrame:
    """For each point, the nearest site by great-circle distance in kilometres.

    ``points`` needs ``key``, ``lat`` and ``lon`` (finite numbers); ``sites``
    needs ``store_id``, ``latitude`` and ``longitude``. Exact ties go to the
    lower ``store_id``. Returns ``key``, ``store_id`` and ``distance_km``, one
    row per row of ``points``.

    Space is cut into cubes, and each cube that holds points gets the sites
    that can be nearest to any place in it: with ``h`` from its middle to its
    corners, those no more than ``2 h`` farther from the middle than the
    nearest one. Every cube chooses from the few sites of the larger cube
    around it, so this work grows with the sites and the cubes, and points
    are compared with a handful of sites in the only join that they take part in.
    """
    from voucherlake.functions.geo import haversine
    c = F.col
    checkpoint_root(points.sparkSession)
    near = sites.filter(c("latitude").isNotNull() & c("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")).groupBy(
        c("latitude").alias("_slat"), c("longitude").alias("_slon")).agg(F.min("store_id").alias("_sid")).checkpoint()
    finest = _site_level(near)
    placed = _cube_columns(points.select(key, "lat", "lon"), "lat", "lon", finest)
    occupied = placed.select(*_AXES).distinct().checkpoint()
    near = near.repartition(points.sparkSession.sparkContext.defaultParallelism, "_sid").select(
        "*", *[F.lit(0).alias(f"_in{a}") for a in _AXES])
    around = [f"_in{a}" for a in _AXES]
    stored = None
    for level in range(2 - finest % 2, finest + 1, 2):
        step = min(level, 2)
        outer = lambda df: df.withColumns({f"_in{a}": F.shiftright(a, step) for a in _AXES})
        cubes = occupied.select(*[F.shiftright(a, finest - level).alias(a) for a in _AXES]).distinct()
        few = cubes.count() <= _FEW_CUBES
        sized = lambda df: F.broadcast(df) if few else df.hint("merge")
        la, lo = F.radians("_slat"), F.radians("_slon")
        near = near.withColumns({"_sx": F.cos(la) * F.cos(lo), "_sy": F.cos(la) * F.sin(lo), "_sz": F.sin(la)})
        middle = lambda a: (c(a) + 0.5) * (2.0 / (1 << level)) - 1.0
        away = F.sqrt(sum((F.pow(c(f"_s{a[1:]}") - middle(a), 2) for a in _AXES), F.lit(0.0)))
        least = near.join(sized(outer(cubes)), around).groupBy(*_AXES).agg(F.min(away).alias("_least"))
        reach = c("_least") + 2 * math.sqrt(3.0) / (1 << level) + 1e-9
        near = near.join(sized(outer(least)), around).filter(away <= reach).select(
            "_slat", "_slon", "_sid", *[c(a).alias(f"_in{a}") for a in _AXES]).checkpoint()
        if stored is not None:
            remove_checkpoint(stored)
        stored = near
    lists = near.groupBy(*[c(f"_in{a}").alias(a) for a in _AXES]).agg(F.collect_list(F.struct("_slat", "_slon", "_sid")).alias("_near"))
    rated = F.array_min(F.transform("_near", lambda s: F.struct(
        haversine(c("lat"), c("lon"), s["_slat"], s["_slon"], 1.0).alias("d"), s["_sid"].alias("s"))))
    return placed.join(sized(lists), _AXES).select(key, rated.alias("_b")).select(
        key, c("_b.s").alias("store_id"), c("_b.d").alias("distance_km"))


def cell_fully_inside(store_cells: DataFrame, lat: str, lon: str, radius_km: Column, grid: Grid,
                      cell: str, divisor: float = 1.0) -> Column:
    """Whether the whole grid ``cell`` lies inside the circle (a conservative test).

    On a sphere the farthest point of a small lat/lon cell from a centre is
    one of its corners, so the cell is inside when every corner is within
    the radius, less a millimetre of slack for rounding. Distances use the
    same haversine form (and ``divisor``) as the geofence test.
    """
    from voucherlake.functions.geo import haversine
    cd = grid.cell_deg
    lat_idx = F.floor(F.col(cell) / F.lit(grid.n_lon))
    lon_idx = F.pmod(F.col(cell), F.lit(grid.n_lon))
    lat_lo = lat_idx * cd - 90.0
    lat_hi = F.least(lat_lo + cd, F.lit(90.0))
    lon_lo = lon_idx * cd - 180.0
    lon_hi = lon_lo + cd
    slack = 1e-6 / divisor
    corners = [haversine(F.col(lat), F.col(lon), a, b, divisor)
               for a in (lat_lo, lat_hi) for b in (lon_lo, lon_hi)]
    return F.greatest(*corners) <= radius_km / F.lit(float(divisor)) - F.lit(slack)
