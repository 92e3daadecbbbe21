"""First-match targeting by lookups alone, for plans that must not aggregate events.

A stream that keeps watermark state cannot also rank candidates per event. So
everything that depends on campaigns only is worked out beforehand: the first
store per domain, per category and age, and per grid cell and age that it
covers, and the few other stores that may win in a cell, as one array. An
event then needs equi-joins with these small tables, and no shuffle of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.functions.cleaning import age_in_band
from voucherlake.functions.geo import haversine, within_radius
from voucherlake.operators import targeting as tg
from voucherlake.operators.geo_join import Grid, circle_cells, grid_for_radii, point_cell
from voucherlake.session import checkpoint_root


@dataclass
class Lookups:
    """What the rules need to know about the campaigns, one table per rule."""

    by_domain: DataFrame
    by_category: DataFrame
    by_cell: DataFrame
    covering: DataFrame
    grid: Grid
    divisor: float


def campaign_lookups(campaigns: DataFrame, pairs: DataFrame, ages: tuple[int, int], divisor: float = 100.0) -> Lookups:
    """Work out the lookups once; they are checkpointed, since a stream reads them in every batch.

    ``ages`` are the least and the greatest age of any subscriber.
    """
    checkpoint_root(campaigns.sparkSession)
    slots = tg.campaign_slots(campaigns)
    grid = grid_for_radii(tg.max_radius_km(slots, divisor))
    by_domain, by_category = tg.slot_lookups(slots, pairs, *ages, use_gender=False)
    names = ["slot", "latitude", "longitude", "target_radius", "min_age", "max_age", "target_gender"]
    cells = circle_cells(slots.select(*[F.col(n).alias(f"s_{n}") for n in names]), "s_latitude", "s_longitude",
                         F.col("s_target_radius") * divisor, grid, "_scell").checkpoint()
    covering = tg.covering_lookup(cells, grid, divisor, *ages, use_gender=False).checkpoint()
    store = F.struct(*[F.col(f"s_{n}").alias(n) for n in names[:-1]])
    by_cell = tg.possible_winners(cells, covering, *ages).groupBy(F.col("_scell").alias("near_cell")).agg(
        F.array_sort(F.collect_list(store)).alias("_near"))
    return Lookups(by_domain.checkpoint(), by_category.checkpoint(), by_cell.checkpoint(), covering, grid, divisor)


def granted_rules(events: DataFrame, subscribers: DataFrame, lookups: Lookups) -> DataFrame:
    """The events that earn a voucher, with ``store_id`` and ``type_ad``.

    ``events`` may be a stream; ``subscribers`` has one row per number. Adds
    ``age``, ``lat`` and ``lon`` as well. The result is that of the batch rules.
    """
    c = F.col
    known = subscribers.filter(c("age").isNotNull()).select("msisdn", "age")
    rows = tg.parse_event_fields(events.join(known, "msisdn")).filter(c("reject_reason").isNull()).drop("reject_reason")
    rows = rows.join(lookups.by_domain, rows.domain == lookups.by_domain.dom_key, "left")
    rows = rows.join(lookups.by_category, rows.new_category.eqNullSafe(lookups.by_category.cat_key)
                     & (rows.age == lookups.by_category.age_key), "left")
    rows = point_cell(rows, "lat", "lon", lookups.grid, "_cell")
    rows = rows.join(lookups.covering, (rows._cell == lookups.covering.cover_cell) & (rows.age == lookups.covering.cover_age), "left")
    rows = rows.join(lookups.by_cell, rows._cell == lookups.by_cell.near_cell, "left")
    holds = lambda s: age_in_band(c("age"), s["min_age"], s["max_age"]) & within_radius(
        haversine(c("lat"), c("lon"), s["latitude"], s["longitude"], lookups.divisor), s["target_radius"])
    # The stores of a cell are sorted, so the first that holds the event is the earliest.
    located = F.least(F.get(F.filter("_near", holds), F.lit(0))["slot"], c("_cover"))
    best = F.least(*[F.when(slot.isNotNull(), F.struct(slot.alias("slot"), F.lit(rule).alias("rule")))
                     for slot, rule in ((located, tg.LOCATION), (c("dom_slot"), tg.DOMAIN), (c("cat_slot"), tg.CATEGORY))])
    types = F.create_map(*[F.lit(x) for pair in tg.TYPE_AD.items() for x in pair])
    return rows.withColumn("_best", best).filter(c("_best").isNotNull()).select(
        *events.columns, "age", "lat", "lon", c("_best.slot").alias("store_id"), types[c("_best.rule")].alias("type_ad"))
