"""How many geofences hold each event, without pairing events and campaigns.

The globe is cut into cells. A campaign whose geofence covers a whole cell is
only counted there, per age; those whose edge crosses it are listed, and each
task measures a bounded share of one cell's events against that list. Cells
shrink as events grow in number, and with them the lists.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlake.functions.geo import EARTH_RADIUS_KM, canonical_latitude, canonical_longitude
from voucherlake.operators.geofence_rows import geofence_rows

_FINEST = 32  # cells per degree, at most
_EVENTS_PER_CELL = 10_000  # on average, if the grid can be that fine
_EVENTS_PER_TASK = 50_000
_PAIRS_AT_ONCE = 1_000_000
_SLACK_KM = 0.005  # cells so near to an edge count as crossed, so that rounding decides nothing
_NOWHERE = -1000 * _FINEST  # the row of events whose place is not a number


def _on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _within(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray, radius: np.ndarray, divisor: float) -> np.ndarray:
    """The geofence test of ``voucherlake.functions.geo``, for places in radians."""
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return np.arctan2(np.sqrt(a), np.sqrt(np.maximum(1 - a, 0))) * 2 * EARTH_RADIUS_KM / divisor <= radius


def holding(lat: np.ndarray, lon: np.ndarray, s_lat: np.ndarray, s_lon: np.ndarray, radius: np.ndarray, divisor: float) -> np.ndarray:
    """For each place (degrees), how many of the circles hold it.

    Cosines of angles settle all pairs but those within rounding of an edge,
    which take the exact test.
    """
    lat, lon, s_lat, s_lon = (np.radians(x) for x in (lat, lon, s_lat, s_lon))
    places, centres = _on_sphere(lat, lon), _on_sphere(s_lat, s_lon).T
    edge, doubt = np.cos(np.minimum(radius * divisor / EARTH_RADIUS_KM, math.pi)), 1e-14
    found = np.zeros(len(lat), dtype=np.int64)
    step = max(_PAIRS_AT_ONCE // max(len(s_lat), 1), 1)
    for start in range(0, len(lat), step):
        part = slice(start, start + step)
        cosines = places[part] @ centres
        sure, possible = cosines > edge + doubt, cosines >= edge - doubt
        found[part] = np.count_nonzero(sure, axis=1)
        if np.count_nonzero(possible) > found[part].sum():
            i, k = np.nonzero(possible & ~sure)
            exact = _within(lat[part][i], lon[part][i], s_lat[k], s_lon[k], radius[k], divisor)
            found[part] += np.bincount(i[exact], minlength=len(cosines))
    return found


def _counter(divisor: float, columns: list[str]):
    """Adds ``n_location`` to some events of a cell, given the cell's fences (``radius`` null: so many more from age ``low`` on)."""
    def count(events: pa.Table, fences: pa.Table) -> pa.Table:
        lat, lon, age = (events[name].to_numpy() for name in ("lat", "lon", "age"))
        covering = fences.filter(fences["radius"].is_null())
        since, more = covering["low"].to_numpy(), covering["n"].to_numpy()
        crossing = fences.filter(fences["radius"].is_valid())
        low, high, *circles = (crossing[name].to_numpy() for name in ("low", "high", "s_lat", "s_lon", "radius"))
        found = np.zeros(len(age), dtype=np.int64)
        order = np.argsort(age, kind="stable")
        ages, starts = np.unique(age[order], return_index=True)
        for value, rows in zip(ages, np.split(order, starts[1:])):
            open_to = (low <= value) & (value <= high)
            found[rows] = more[since <= value].sum()
            if open_to.any():
                found[rows] += holding(lat[rows], lon[rows], *(x[open_to] for x in circles), divisor)
        return events.select(columns).append_column("n_location", pa.array(found, pa.int64()))
    return count


def _per_degree(cells: DataFrame) -> int:
    """The finest grid (a power of two) whose occupied cells hold enough events on average."""
    levels = [1 << i for i in range(_FINEST.bit_length())]
    coarser = F.inline(F.array(*[F.struct(F.lit(n).alias("per_degree"), F.floor(F.col("lat_cell") * n / _FINEST).alias("i"),
                                          F.floor(F.col("lon_cell") * n / _FINEST).alias("k")) for n in levels]))
    means = cells.select(coarser, "n").groupBy("per_degree", "i", "k").agg(F.sum("n").alias("n")).groupBy("per_degree").agg(F.avg("n").alias("n"))
    return max((r["per_degree"] for r in means.collect() if r["n"] >= _EVENTS_PER_CELL), default=1)


def fences_by_cell(stores: DataFrame, divisor: float, per_degree: int) -> DataFrame:
    """What each cell has to know about the geofences: those crossing it, and how many cover it from which age on."""
    c, half_turn = F.col, 180 * per_degree
    usable = stores.filter((c("target_radius") >= 0) & ~F.isnan("target_radius") & ~F.isnan("latitude") & ~F.isnan("longitude") & (c("min_age") <= c("max_age")))
    circles = usable.select(canonical_latitude(c("latitude")).alias("_at_lat"), canonical_longitude(c("latitude"), c("longitude")).alias("_at_lon"),
                            c("latitude").alias("s_lat"), c("longitude").alias("s_lon"), c("target_radius").alias("radius"),
                            c("min_age").cast("long").alias("low"), c("max_age").cast("long").alias("high"))
    runs = geofence_rows(circles, "_at_lat", "_at_lon", c("radius") * divisor, per_degree, _SLACK_KM)
    on_globe = lambda cell: (F.pmod(cell + half_turn, F.lit(2 * half_turn)) - half_turn).cast("int").alias("lon_cell")

    covers, none = c("inner_first") <= c("inner_last"), F.array().cast("array<bigint>")
    span = lambda first, last: F.when(first <= last, F.sequence(first.cast("long"), last.cast("long"))).otherwise(none)
    around = c("last") - c("first") + 1 == 2 * half_turn
    beside = (F.when(~covers, span(c("first"), c("last"))).when(around, span(c("inner_last") + 1, c("inner_first") - 1 + 2 * half_turn))
              .otherwise(F.concat(span(c("first"), c("inner_first") - 1), span(c("inner_last") + 1, c("last")))))
    crossing = runs.select("lat_cell", F.explode(beside).alias("_cell"), "s_lat", "s_lon", "radius", "low", "high").select(
        "lat_cell", on_globe(c("_cell")), "s_lat", "s_lon", "radius", "low", "high", F.lit(1).cast("long").alias("n"))

    # A covering run adds one from its first cell and its lowest age on, and takes it off behind its last cell and its highest age.
    step = lambda at, age, n: F.struct(at.cast("long").alias("at"), age.alias("low"), F.lit(n).cast("long").alias("n"))
    first, behind, older = c("inner_first"), c("inner_last") + 1, c("high") + 1
    steps = runs.filter(covers).select("lat_cell", F.inline(F.array(
        step(first, c("low"), 1), step(behind, c("low"), -1), step(first, older, -1), step(behind, older, 1)))).groupBy("lat_cell", "low", "at").agg(F.sum("n").alias("n"))
    along = Window.partitionBy("lat_cell", "low").orderBy("at")
    level = steps.select("lat_cell", "low", "at", F.sum("n").over(along).alias("n"), F.lead("at").over(along).alias("_until")).filter("n != 0")
    covering = level.select("lat_cell", "low", "n", F.explode(F.sequence(c("at"), c("_until") - 1)).alias("_cell")).groupBy(
        "lat_cell", on_globe(c("_cell")), "low").agg(F.sum("n").alias("n"))
    return crossing.unionByName(covering, allowMissingColumns=True)


def count_geofences(events: DataFrame, stores: DataFrame, divisor: float = 100.0) -> DataFrame:
    """``events`` with ``n_location``, the number of stores whose geofence and age band hold the event.

    ``events`` need ``lat``, ``lon`` and ``age``, and are read three times, so
    they should be stored. Distances are divided by ``divisor``.
    """
    c = F.col
    lat, lon = canonical_latitude(c("lat")), canonical_longitude(c("lat"), c("lon"))
    somewhere = ~F.isnan("lat") & ~F.isnan("lon")

    def placed(df: DataFrame, n: int) -> DataFrame:
        return df.withColumns({"lat_cell": F.when(somewhere, F.least(F.floor(lat * n), F.lit(90 * n - 1))).otherwise(_NOWHERE).cast("int"),
                               "lon_cell": F.when(somewhere, F.least(F.floor(lon * n), F.lit(180 * n - 1))).otherwise(0).cast("int")})

    per_degree = _per_degree(placed(events, _FINEST).groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("n")))
    cell = ["lat_cell", "lon_cell"]
    shares = placed(events, per_degree).groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / _EVENTS_PER_TASK).cast("int").alias("_shares")).checkpoint()
    dealt = placed(events, per_degree).join(F.broadcast(shares), cell).withColumn(
        "_share", F.pmod(F.xxhash64(*events.columns), c("_shares")).cast("int")).drop("_shares")
    fences = fences_by_cell(stores, divisor, per_degree).join(F.broadcast(shares.toDF(*cell, "_parts")), cell).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), c("_parts") - 1))).drop("_parts")
    schema = T.StructType([*events.schema.fields, T.StructField("n_location", T.LongType())])
    return dealt.groupBy(*cell, "_share").cogroup(fences.groupBy(*cell, "_share")).applyInArrow(_counter(divisor, events.columns), schema)
