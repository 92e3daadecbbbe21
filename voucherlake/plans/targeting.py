"""Batch voucher targeting jobs over the raw tables.

Every job reads the probe events, the subscriber deliveries, the campaigns
and the targeting pairs from ``root`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlake.operators import targeting as tg
from voucherlake.operators.geofence_counts import count_geofences
from voucherlake.operators.skew import broadcast_small
from voucherlake.operators.voucher_log import append_once, next_commit, read_voucher_log
from voucherlake.plans.feed import bad_coordinate_events
from voucherlake.schemas import VOUCHER_COLUMNS
from voucherlake.session import checkpoint_root, job_dir
from voucherlake.sources.tables import read_input, read_inputs


def targeting_inputs(spark: SparkSession, root: str):
    """Events, subscribers, campaigns and pairs, read with declared schemas."""
    return read_inputs(spark, root, "dpi_events", "subscribers", "campaigns", "campaign_domains")


def target(spark: SparkSession, root: str, divisor: float = 100.0, use_gender: bool = False,
           shadowed: bool = False, keep_all: bool = False) -> tg.Targeting:
    """Run first-match targeting over the tables under ``root``."""
    events, subs, campaigns, pairs = targeting_inputs(spark, root)
    slots = tg.shadowed_slots(campaigns) if shadowed else tg.campaign_slots(campaigns)
    return tg.assign_vouchers(events, subs, slots, pairs, divisor=divisor, use_gender=use_gender,
                              keep_all=keep_all)


def _grant_and_log(spark: SparkSession, root: str, name: str, out_dir: str | None = None, **options) -> DataFrame:
    """Target, log the vouchers as one commit and quarantine unreadable events.

    Both tables lie under ``out_dir`` and only grow: a run adds the events
    that no earlier run has logged there. Without ``out_dir`` the run starts
    new tables.
    """
    result = target(spark, root, **options)
    vouchers = result.vouchers
    out = out_dir or job_dir(spark, name)
    log_path, quarantine = os.path.join(out, "voucher_log"), os.path.join(out, "quarantine")
    events = read_input(spark, root, "dpi_events")
    within = tuple(events.agg(F.min("event_id"), F.max("event_id")).first())
    within = None if within[0] is None else within
    append_once(bad_coordinate_events(events), quarantine, next_commit(spark, quarantine), within=within)
    append_once(vouchers, log_path, next_commit(spark, log_path), within=within)
    result.release()
    return read_voucher_log(spark, log_path, vouchers.schema).select(*VOUCHER_COLUMNS)


def grant_vouchers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Batch targeting: at most one voucher per distinct event, logged once.

    Distances are in the system's km/100 unit. Vouchers are appended to the
    voucher log under ``out_dir`` (default: a new one) and every event with
    unreadable coordinates to the quarantine table beside it; the returned
    rows are those of the log. Running again adds no voucher twice.
    """
    return _grant_and_log(spark, root, "grant_vouchers", out_dir)


def grant_vouchers_true_km(spark: SparkSession, root: str) -> DataFrame:
    """Targeting with geofences measured in true kilometres."""
    return _grant_and_log(spark, root, "grant_vouchers_true_km", divisor=1.0)


def grant_vouchers_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Targeting where the location and category rules honour target gender."""
    return _grant_and_log(spark, root, "grant_vouchers_by_gender", use_gender=True)


def grant_vouchers_shadowed(spark: SparkSession, root: str) -> DataFrame:
    """Targeting with the shadowing of the legacy campaign cache.

    Stores sharing (radius, category) all act as the last of them, at their
    own positions; see ``resolve_shadowed_campaigns``.
    """
    return _grant_and_log(spark, root, "grant_vouchers_shadowed", shadowed=True)


def resolve_shadowed_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Each store's slot and the effective store it resolves to."""
    return tg.resolve_shadowed_campaigns(read_input(spark, root, "campaigns"))


def enrich_subscriber(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events of known numbers with the first-delivered age and gender."""
    events, subs = read_inputs(spark, root, "dpi_events", "subscribers")
    first = tg.first_subscriber_rows(subs)
    joined = tg.enrich_subscriber(events.select("event_id", "msisdn").distinct(), first)
    return joined.select("event_id", "msisdn", "age", "gender")


def age_gate(spark: SparkSession, root: str) -> DataFrame:
    """Events whose known subscriber has an age, the precondition of every rule."""
    return enrich_subscriber(spark, root).filter(F.col("age").isNotNull()).select("event_id", "msisdn", "age")


def unmatched_event_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Event counts per targeting outcome: voucher type or why none was granted."""
    result = target(spark, root, keep_all=True)
    return result.events.groupBy("outcome").agg(F.count(F.lit(1)).alias("events"))


def grant_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct events earning a voucher, per category as delivered."""
    result = target(spark, root, keep_all=True)
    return (result.events.groupBy("new_category")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.col("type_ad")).alias("granted"))
            .withColumn("grant_rate", F.col("granted") / F.col("events")))


def campaign_reach_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Vouchers and distinct subscribers per campaign and rule in one targeting run."""
    vouchers = target(spark, root).vouchers
    return (vouchers.groupBy("store_id", "type_ad")
            .agg(F.count(F.lit(1)).alias("vouchers"), F.countDistinct("msisdn").alias("subscribers")))


def match_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Every (event, campaign) pair whose true-km geofence and age band hold the event."""
    events, subs, campaigns = read_inputs(spark, root, "dpi_events", "subscribers", "campaigns")
    prepared = tg.prepare_events(events.select("event_id", "msisdn", "latitude", "longitude"), subs).filter("eligible")
    slots = tg.campaign_slots(campaigns)
    grid = tg.grid_for_radii(tg.max_radius_km(slots, 1.0))
    pairs = tg.location_matches(prepared, slots, 1.0, grid)
    return pairs.select("event_id", "store_id", F.col("distance").alias("distance_km"))


def event_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible event, how many campaigns match it by location, domain and category.

    Domain and category counts come from small per-key lookups, location
    counts from the geofences that cover or cross the event's grid cell.
    """
    events, subs, campaigns, pairs = targeting_inputs(spark, root)
    checkpoint_root(spark)
    slots = tg.campaign_slots(campaigns)
    dom_n, cat_n = broadcast_small([tg.domain_counts(slots, pairs), tg.category_counts(slots, *tg.subscriber_age_range(subs))])
    ev = tg.prepare_events(events, subs).filter("eligible")
    ev = ev.join(dom_n, ev.domain == dom_n.dom_key, "left")
    ev = ev.join(cat_n, ev.new_category.eqNullSafe(cat_n.cat_key) & (ev.age == cat_n.age_key), "left")
    counted = ev.select("event_id", "lat", "lon", "age", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_domain", "n_category")])
    return count_geofences(counted.checkpoint(), slots).select("event_id", "n_location", "n_domain", "n_category")


def nearest_store(spark: SparkSession, root: str) -> DataFrame:
    """For each event with numeric coordinates, the nearest campaign store in km."""
    from voucherlake.operators.geo_join import nearest_points
    events = read_input(spark, root, "dpi_events").select("event_id", "latitude", "longitude")
    located = tg.parse_event_fields(events).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    # Replayed events are dropped last: their results are alike, and numbers are compared faster than texts.
    return nearest_points(located, read_input(spark, root, "campaigns")).distinct()


def append_vouchers_idempotent(spark: SparkSession, root: str, runs: int = 3, retried: int = 1) -> DataFrame:
    """Log vouchers in ``runs`` separate commits and retry one; the table afterwards.

    Run ``k`` targets the events with ``event_id % runs == k`` and appends its
    vouchers as commit ``k``. Re-running commit ``retried`` replaces that
    commit's partition only, so every voucher stays logged exactly once.
    """
    events, subs, campaigns, pairs = targeting_inputs(spark, root)
    slots = tg.campaign_slots(campaigns)
    log_path = os.path.join(job_dir(spark, "voucher_log"), "vouchers")
    age_range = tg.subscriber_age_range(subs)
    grid = tg.grid_for_radii(tg.max_radius_km(slots, 100.0))
    hot = tg.hot_keys(events, "msisdn")
    tables = tg.campaign_tables(slots, pairs, age_range, grid, reused=True)
    schema = None
    for k in list(range(runs)) + [retried]:
        part = events.filter(F.pmod(F.col("event_id"), F.lit(runs)) == k)
        result = tg.assign_vouchers(part, subs, slots, pairs, age_range=age_range, grid=grid, hot=hot, tables=tables)
        append_once(result.vouchers, log_path, k)
        result.release()
        schema = result.vouchers.schema
    tables.release()
    return read_voucher_log(spark, log_path, schema)


def approx_distance_quantiles(spark: SparkSession, root: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the event-to-store distance of location vouchers.

    Distances are in the system's km/100 unit. ``percentile_approx`` merges
    per-partition sketches, so the quantiles cost one pass and a tiny
    shuffle; the rank error is at most ``1 / accuracy`` of the row count.
    """
    events, subs, campaigns, pairs = targeting_inputs(spark, root)
    scored = tg.assign_vouchers(events, subs, tg.campaign_slots(campaigns), pairs).events
    located = scored.filter(F.col("type_ad") == 1).select("lat", "lon", "store_id")
    stores = campaigns.select("store_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    dist = tg.haversine(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"), 100.0)
    d = located.join(stores, "store_id", "inner").select(dist.alias("d"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    est = d.agg(F.percentile_approx("d", q_arr, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(q_arr.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"))
