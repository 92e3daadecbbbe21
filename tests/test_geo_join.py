"""The grid spatial join and the nearest-site search against brute force.

Points and sites are made up here, including poles, the antimeridian,
out-of-range latitudes and zero radii, and every pair is checked directly.
"""

import random

import pytest
from pyspark.sql import functions as F

from voucherlake.functions.geo import haversine, within_radius
from voucherlake.operators import geofence_counts
from voucherlake.operators.targeting import location_matches
from voucherlake.operators.geo_join import circle_cells, grid_for_radii, nearest_points, point_cell


def _points(n, seed):
    rnd = random.Random(seed)
    pts = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(n)]
    pts += [(n, 90.0, 0.0), (n + 1, -89.99, 179.99), (n + 2, 0.0, -180.0), (n + 3, 200.0, 10.0),
            (n + 4, -95.0, 370.0), (n + 5, 45.0, 179.999)]
    return pts


@pytest.mark.parametrize("radius_km", [50.0, 900.0])
def test_grid_join_equals_brute_force(spark, radius_km):
    rnd = random.Random(3)
    sites = [(j, rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.choice([0.0, radius_km / 2, radius_km]))
             for j in range(40)]
    sites += [(40, 89.5, 0.0, radius_km), (41, 0.0, 179.9, radius_km), (42, -20.0, -170.0, radius_km)]
    pts = spark.createDataFrame(_points(400, 1), "pid long, lat double, lon double")
    st = spark.createDataFrame(sites, "sid long, slat double, slon double, r double")
    grid = grid_for_radii(radius_km)
    cells = circle_cells(st, "slat", "slon", F.col("r"), grid, "sc")
    pc = point_cell(pts, "lat", "lon", grid, "pc")
    d = haversine(F.col("lat"), F.col("lon"), F.col("slat"), F.col("slon"), 1.0)
    fast = {(r.pid, r.sid) for r in pc.join(cells, (F.col("pc") == F.col("sc")) & within_radius(d, F.col("r")))
            .select("pid", "sid").collect()}
    slow = {(r.pid, r.sid) for r in pts.join(st, within_radius(d, F.col("r")), "inner").select("pid", "sid").collect()}
    assert fast == slow and len(slow) > 0


@pytest.mark.parametrize("radius,divisor", [(3.0, 1.0), (4.0, 100.0), (250.0, 100.0)])
def test_location_matches_equal_brute_force(spark, radius, divisor):
    """Every pair within a radius, those exactly on its edge too, with the haversine distance."""
    rnd = random.Random(17)
    places = [(la, lo) for _, la, lo in _points(60, 5)] + [(10 + rnd.random() / 9, 105 + rnd.random() / 9) for _ in range(300)]
    places += [(90.0, 12.0), (-170.0, 5.0), (36010.0, 105.0), (1e7, 1e7), (float("inf"), 1.0), (float("nan"), 1.0), (10.0, 105.0), (10.0, 105.01)]
    events = spark.createDataFrame([(i, la, lo, rnd.choice([17, 18, 40, None])) for i, (la, lo) in enumerate(places)],
                                   "event_id long, lat double, lon double, age int")
    on_edge = spark.range(1).select(haversine(F.lit(10.0), F.lit(105.0), F.lit(10.0), F.lit(105.01), divisor)).first()[0]
    stores = [(10 + rnd.random() / 9, 105 + rnd.random() / 9, rnd.random() * radius, 18, 60) for _ in range(40)]
    stores += [(10.0, 105.0, on_edge, 0, 99), (10.0, 105.0, 0.0, 0, 99), (89.99, 0.0, radius, 0, 99), (10.0, -75.0, radius, 0, 99), (190.0, 285.0, radius, 0, 99),
               (10.0, 105.0, float("nan"), 0, 99), (10.0, 105.0, None, 0, 99), (None, 105.0, radius, 0, 99), (10.0, 105.0, radius, 60, 18), (10.0, 105.0, -1.0, 0, 99)]
    slots = spark.createDataFrame([(j, j, *store) for j, store in enumerate(stores)],
                                  "slot long, store_id long, latitude double, longitude double, target_radius double, min_age int, max_age int")
    got = [tuple(r) for r in location_matches(events, slots, divisor, grid_for_radii(radius * divisor)).select("event_id", "store_id", "distance").collect()]
    d = haversine(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"), divisor)
    near = within_radius(d, F.col("target_radius")) & F.col("age").between(F.col("min_age"), F.col("max_age"))
    want = [tuple(r) for r in events.join(slots, near).select("event_id", "store_id", d).collect()]
    assert sorted(got) == sorted(want) and len(got) > 50


def test_nearest_equals_brute_force(spark):
    rnd = random.Random(5)
    sites = [(j, rnd.uniform(5, 25), rnd.uniform(95, 115)) for j in range(60)] + [(60, 10.0, 100.0), (61, 10.0, 100.0)]
    pts = spark.createDataFrame([(i, la, lo) for i, la, lo in _points(300, 2)] + [(999, 10.0, 100.0)],
                                "event_id long, lat double, lon double")
    st = spark.createDataFrame(sites, "store_id long, latitude double, longitude double")
    got = {r.event_id: (r.store_id, round(r.distance_km, 6)) for r in nearest_points(pts, st).collect()}
    d = haversine(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"), 1.0)
    pairs = pts.join(st, F.lit(True)).select("event_id", "store_id", d.alias("d"))
    best = pairs.groupBy("event_id").agg(F.min(F.struct("d", "store_id")).alias("b")).collect()
    want = {r.event_id: (r.b.store_id, round(r.b.d, 6)) for r in best}
    assert got == want
    assert got[999] == (60, 0.0)


def test_nearest_compares_points_with_few_sites(spark):
    """Points are joined once, whatever the number of sites around them, and crowded sites are told apart."""
    rnd = random.Random(8)
    sites = [(j, 10 + rnd.random() * 0.2, 105 + rnd.random() * 0.2) for j in range(3000)]
    pts = spark.createDataFrame([(i, 10 + rnd.random() * 0.2, 105 + rnd.random() * 0.2) for i in range(200)] + [(200, -60.0, -70.0)],
                                "event_id long, lat double, lon double")
    st = spark.createDataFrame(sites, "store_id long, latitude double, longitude double")
    found = nearest_points(pts, st)
    d = haversine(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"), 1.0)
    best = pts.join(st, F.lit(True)).groupBy("event_id").agg(F.min(F.struct(d.alias("d"), "store_id")).alias("b"))
    assert {r.event_id: r.store_id for r in found.collect()} == {r.event_id: r.b.store_id for r in best.collect()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Union" not in plan


@pytest.mark.parametrize("widest", [0.5, 9.0, 120.0])
def test_geofence_counts_equal_brute_force(spark, monkeypatch, widest):
    """Whole cells are counted at once, edges place by place, and crowded cells are dealt over tasks."""
    monkeypatch.setattr(geofence_counts, "_EVENTS_PER_TASK", 40)
    monkeypatch.setattr(geofence_counts, "_EVENTS_PER_CELL", 20)
    rnd = random.Random(11)
    places = [(la, lo) for _, la, lo in _points(150, 3)] + [(10 + rnd.random() * 3, 105 + rnd.random() * 3) for _ in range(500)]
    places += [(float("nan"), 5.0), (10.0, float("nan")), (10.0, 105.0), (90.0, 0.0), (-90.0, 7.0)]
    events = spark.createDataFrame([(i, la, lo, rnd.choice([17, 18, 30, 60, 61])) for i, (la, lo) in enumerate(places)],
                                   "event_id long, lat double, lon double, age int")
    stores = [(rnd.uniform(8, 15), rnd.uniform(103, 110), rnd.choice([0.1, 0.6, 1.0]) * widest, *sorted((rnd.randrange(15, 65), rnd.randrange(15, 65))))
              for _ in range(60)]
    stores += [(10.0, 105.0, 0.0, 0, 99), (89.9, 0.0, widest, 18, 60), (5.0, 179.95, widest, 18, 60), (200.0, 50.0, widest, 18, 60), (1.0, 1.0, 201.0, 18, 60),
               (10.0, 105.0, None, 0, 99), (None, 105.0, widest, 0, 99), (10.0, 105.0, float("nan"), 0, 99), (10.0, 105.0, widest, 40, 20), (10.0, 105.0, widest, None, 99)]
    stores = spark.createDataFrame(stores, "latitude double, longitude double, target_radius double, min_age int, max_age int")
    near = within_radius(haversine(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")), F.col("target_radius"))
    pairs = events.join(stores, near & F.col("age").between(F.col("min_age"), F.col("max_age"))).groupBy("event_id").count()
    want = {r["event_id"]: r["count"] for r in pairs.collect()}
    got = {r["event_id"]: r["n_location"] for r in geofence_counts.count_geofences(events, stores).collect()}
    assert got == {i: want.get(i, 0) for i in range(len(places))} and len(set(got.values())) > 2
