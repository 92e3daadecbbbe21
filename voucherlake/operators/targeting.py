"""First-match voucher targeting.

Each probe event is checked against the campaigns in ascending store order
(the *slot*); the first store with a hit grants, and within one store the
rules are tried as location (type 1), domain (type 3), then category
(type 2). Instead of a nested loop over stores, the job runs three
per-rule lookups whose best candidates are compared per event:

* **domain** (type 3): an equi-join on the visited domain against the
  earliest slot that targets it;
* **category** (type 2): an equi-join on (category, age) against the
  earliest slot whose category and age band accept it, precomputed by
  exploding each campaign's age band;
* **location** (type 1): a grid equi-join on cells (see ``geo_join``) with the
  exact haversine and age tests as residuals, and with the slot bounded by
  the best domain or category candidate, since a later store can never win.

The winner is the least (slot, rule priority). No step pairs every event
with every store, nothing is collected to the driver, and the campaign-side
lookups are small tables that adaptive execution broadcasts when their
measured size allows and shuffles otherwise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherlake.functions.cleaning import (age_in_band, blank_to_null, gender_matches, parse_coordinate,
                                            reject_reason_from, trimmed, worked_out_once)
from voucherlake.functions.geo import EARTH_RADIUS_KM, haversine, on_sphere, within_radius
from voucherlake.operators.geo_join import Grid, cell_fully_inside, circle_cells, grid_for_radii, point_cell
from voucherlake.operators.skew import SALT, broadcast_if_small, broadcast_small, hot_keys, replicate_hot, salt_rows
from voucherlake.session import checkpoint_root, remove_checkpoint

# Rule priority inside one store, and the voucher type each rule logs.
LOCATION, DOMAIN, CATEGORY = 0, 1, 2
TYPE_AD = {LOCATION: 1, DOMAIN: 3, CATEGORY: 2}

# Campaign attributes the rules read.
SLOT_COLUMNS = ["slot", "store_id", "store_name", "latitude", "longitude", "target_radius",
                "target_category", "min_age", "max_age", "target_gender"]


# Stores in a cell from which on it pays to know which of them cover it.
CROWDED = 64
# Largest campaign-side lookup that is sent to every task, in bytes.
LOOKUP_BYTES = 64 << 20


# --------------------------------------------------------------------------- subscribers

def first_subscriber_rows(subscribers: DataFrame) -> DataFrame:
    """One row per exact msisdn: the earliest delivered, least (load_id, line_no).

    A row-number filter of 1 is planned as a group limit, so each map task
    forwards one row per number before the shuffle.
    """
    w = Window.partitionBy("msisdn").orderBy("load_id", "line_no")
    return subscribers.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_subscriber_rows(subscribers: DataFrame) -> DataFrame:
    """One row per exact msisdn: the latest delivered, greatest (load_id, line_no)."""
    w = Window.partitionBy("msisdn").orderBy(F.col("load_id").desc(), F.col("line_no").desc())
    return subscribers.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def enrich_subscriber(events: DataFrame, subscribers: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the subscriber's age and gender to each event by exact msisdn.

    ``subscribers`` must hold one row per msisdn (see ``first_subscriber_rows``).
    With ``how="inner"`` events of unknown numbers are dropped; with
    ``how="left"`` they are kept and ``known`` tells them apart.
    """
    subs = subscribers.select("msisdn", "age", "gender", F.lit(True).alias("known"))
    out = events.join(subs, "msisdn", how)
    return out.withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


# --------------------------------------------------------------------------- campaigns

def campaign_slots(campaigns: DataFrame) -> DataFrame:
    """Campaigns in visiting order: each store occupies the slot of its own id."""
    return campaigns.select(F.col("store_id").alias("slot"), *[c for c in SLOT_COLUMNS if c != "slot"])


def resolve_shadowed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Map each store to the last store sharing its (radius, category).

    The legacy campaign cache keyed stores by radius and category only, so
    of several stores with the same pair the last one loaded overwrote the
    others while they kept their place in the visiting order. Returns
    ``slot`` (the store's own id) and ``effective_store_id``. Keys compare
    exactly with nulls equal; a group-then-join keeps a popular pair from
    landing in one task.
    """
    last = (campaigns.groupBy("target_radius", "target_category")
            .agg(F.max("store_id").alias("effective_store_id")))
    c = campaigns.alias("c")
    g = last.alias("g")
    cond = (F.col("c.target_radius").eqNullSafe(F.col("g.target_radius"))
            & F.col("c.target_category").eqNullSafe(F.col("g.target_category")))
    return c.join(g, cond, "inner").select(F.col("c.store_id").alias("slot"), "g.effective_store_id")


def shadowed_slots(campaigns: DataFrame) -> DataFrame:
    """Visiting order in which every slot carries its effective store's attributes."""
    mapping = resolve_shadowed_campaigns(campaigns)
    eff = campaigns.select(*[c for c in SLOT_COLUMNS if c != "slot"])
    return (mapping.join(eff, mapping.effective_store_id == eff.store_id, "inner")
            .select(*SLOT_COLUMNS))


def store_domain_sets(pairs: DataFrame) -> DataFrame:
    """Distinct non-blank target domains per store, sorted by code point."""
    usable = pairs.filter(F.col("domain").isNotNull() & (F.col("domain") != "") & F.col("store_id").isNotNull())
    return usable.groupBy("store_id").agg(F.array_sort(F.collect_set("domain")).alias("domains"))


# --------------------------------------------------------------------------- events

def parse_event_fields(events: DataFrame) -> DataFrame:
    """Read the coordinate texts as doubles and record why unreadable ones fail.

    Each text is read once, and looked at again only if that fails.
    """
    c = F.col
    out = events.withColumns({"lat": parse_coordinate(c("latitude")), "lon": parse_coordinate(c("longitude"))})
    reason = reject_reason_from(trimmed(c("latitude")), trimmed(c("longitude")), c("lat"), c("lon"))
    out = out.withColumn("reject_reason", F.when(c("lat").isNull() | c("lon").isNull(), reason))
    return worked_out_once(out, "lat", "lon", "reject_reason")


def prepare_events(events: DataFrame, subscribers: DataFrame, key: str | list[str] = "event_id",
                   keep_all: bool = False, hot: list | None = None, salts: int | None = None) -> DataFrame:
    """Distinct events with subscriber, age and parsed coordinates.

    Events are hash-partitioned once on (msisdn, salt), hot numbers salted,
    joined to the first subscriber row per number and de-duplicated on all
    their columns (replayed copies are identical), all within that one
    partitioning. ``eligible`` marks events a rule may consider: a known
    subscriber with an age and readable coordinates.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if hot is None:
        hot = hot_keys(events, "msisdn")
    subs = first_subscriber_rows(subscribers).select("msisdn", "age", "gender", F.lit(True).alias("known"))
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = salts or int(parts)
    ev = salt_rows(events, "msisdn", hot, salts, keys).repartition(parts, "msisdn", SALT)
    # Left as it is, by number alone, the subscribers' partitioning would be taken for the events too and undo the salting.
    subs = replicate_hot(subs, "msisdn", hot, salts).repartition(parts, "msisdn", SALT)
    ev = ev.join(subs, ["msisdn", SALT], "left" if keep_all else "inner")
    ev = ev.withColumn("known", F.coalesce(F.col("known"), F.lit(False))).distinct()
    parsed = parse_event_fields(ev)
    return parsed.withColumn("eligible", F.col("known") & F.col("age").isNotNull()
                             & F.col("reject_reason").isNull())


# --------------------------------------------------------------------------- rule lookups


def domain_counts(slots: DataFrame, pairs: DataFrame) -> DataFrame:
    """Number of distinct known stores targeting each non-empty domain."""
    usable = pairs.filter(F.col("domain").isNotNull() & (F.col("domain") != "")).select(
        F.col("store_id").alias("_pair_store"), F.col("domain").alias("_dom"))
    s = slots.select("slot", "store_id")
    joined = usable.join(s, usable._pair_store == s.store_id, "inner")
    return joined.groupBy(F.col("_dom").alias("dom_key")).agg(F.countDistinct("slot").alias("n_domain"))


def category_counts(slots: DataFrame, age_lo: int, age_hi: int) -> DataFrame:
    """Number of stores per (category, age) whose category and band accept it."""
    first = F.greatest(F.col("min_age"), F.lit(age_lo))
    last = F.least(F.col("max_age"), F.lit(age_hi))
    banded = (slots.filter(F.col("min_age").isNotNull() & F.col("max_age").isNotNull() & (first <= last))
              .select(F.col("target_category").alias("cat_key"),
                      F.explode(F.sequence(first, last)).alias("age_key"), "slot"))
    return banded.groupBy("cat_key", "age_key").agg(F.count(F.lit(1)).alias("n_category"))


def location_matches(events: DataFrame, slots: DataFrame, divisor: float, grid: Grid,
                     use_gender: bool = False, bound: str | None = None,
                     keys: list[str] | None = None) -> DataFrame:
    """All (event, slot) pairs meeting the type 1 test, with the distance.

    ``events`` needs ``lat``, ``lon``, ``age`` (and ``gender``); when ``bound``
    names a column, only slots at or before it are considered.

    There can be as many pairs as events times stores, so little is done for
    each: the cosine of the angle between event and store, three products,
    settles all but those on an edge, and only pairs that are found get their
    distance worked out.
    """
    keys = keys or ["event_id"]
    ev_cols = keys + ["lat", "lon", "age"] + (["gender"] if use_gender else []) + ([bound] if bound else [])
    c = F.col
    ev = point_cell(events.select(*ev_cols), "lat", "lon", grid, "_cell")
    # Angles of many turns lose digits, so those events take the exact test everywhere.
    usual = (F.abs("lat") <= 1000) & (F.abs("lon") <= 1000)
    ev = ev.withColumns(dict(zip(("_x", "_y", "_z"), on_sphere(c("lat"), c("lon"))))).withColumn("_doubt", F.when(usual, 1e-14).otherwise(9.0))
    ev = worked_out_once(ev, "_cell", "_x", "_y", "_z", "_doubt").filter(c("_cell").isNotNull())
    st = slots.select(*[c(name).alias(f"s_{name}") for name in ["slot", "store_id", "latitude", "longitude", "target_radius", "min_age", "max_age"]
                        + ["target_gender"] * use_gender])
    reach = c("s_target_radius") * F.lit(float(divisor))
    st = st.withColumns(dict(zip(("_sx", "_sy", "_sz"), on_sphere(c("s_latitude"), c("s_longitude"))))).withColumn(
        "_edge", F.cos(F.least(reach / F.lit(EARTH_RADIUS_KM), F.lit(math.pi))))
    st = broadcast_if_small(circle_cells(st, "s_latitude", "s_longitude", reach, grid, "_scell"))
    cond = c("_cell") == c("_scell")
    if bound:
        cond = cond & (c(bound).isNull() | (c("s_slot") <= c(bound)))
    cond = cond & age_in_band(c("age"), c("s_min_age"), c("s_max_age"))
    if use_gender:
        cond = cond & gender_matches(c("gender"), c("s_target_gender"))
    dist = haversine(c("lat"), c("lon"), c("s_latitude"), c("s_longitude"), divisor)
    cosine = c("_x") * c("_sx") + c("_y") * c("_sy") + c("_z") * c("_sz")
    surely = cosine.between(c("_edge") + c("_doubt"), F.lit(2.0))  # not-a-number is above every number
    cond = cond & (surely | ((cosine >= c("_edge") - c("_doubt")) & within_radius(dist, c("s_target_radius"))))
    return ev.join(st, cond, "inner").select(*keys, c("s_slot").alias("slot"), c("s_store_id").alias("store_id"), dist.alias("distance"))


def possible_winners(store_cells: DataFrame, covers: DataFrame, age_lo: int, age_hi: int) -> DataFrame:
    """The (cell, store) rows that can still win an event by location.

    A row is left out when for every age in the store's band an earlier
    store, or this one itself, covers the whole cell: the cover lookup
    answers all those events. What stays depends on how stores overlap at
    the edges of cells, not on how many there are.
    """
    c = F.col
    by_cell = covers.groupBy(c("cover_cell").alias("_covered_cell")).agg(
        F.collect_list(F.struct("cover_age", "_cover")).alias("_covers"))
    first, last = F.greatest(c("s_min_age"), F.lit(age_lo)), F.least(c("s_max_age"), F.lit(age_hi))
    closed = F.filter("_covers", lambda x: x["cover_age"].between(first, last) & (x["_cover"] <= c("s_slot")))
    usable = store_cells.filter(c("s_min_age").isNotNull() & c("s_max_age").isNotNull() & (first <= last))
    return usable.join(by_cell.hint("merge"), c("_scell") == c("_covered_cell"), "left").filter(
        c("_covers").isNull() | (F.size(closed) <= last - first)).drop("_covered_cell", "_covers")


def in_crowded_cells(store_cells: DataFrame, least: int = CROWDED) -> DataFrame:
    """The (cell, store) rows of cells that at least ``least`` stores touch.

    Elsewhere events are compared with the few stores directly. A lookup of
    every cell and age would be many times larger than the stores where
    geofences are small and the grid is fine.
    """
    crowded = store_cells.groupBy("_scell").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= least)
    return store_cells.join(crowded.hint("merge"), "_scell", "left_semi")


@dataclass
class Targeting:
    """Outcome of a targeting run.

    ``events``: every distinct event considered, with ``outcome`` and, for
    winners, ``store_id``/``store_name``/``type_ad``. ``vouchers``: one row
    per granted event in the voucher layout. ``rejected``: eligible-looking
    events whose coordinates could not be read, with ``reject_reason``.
    All three read ``stored``, the run's checkpoints.
    """

    events: DataFrame
    vouchers: DataFrame
    rejected: DataFrame
    stored: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Delete the run's checkpoints, once its results are written elsewhere."""
        for df in self.stored:
            remove_checkpoint(df)


def subscriber_age_range(subscribers: DataFrame) -> tuple[int, int]:
    """Smallest and largest subscriber age (two scalars, one small aggregate)."""
    row = subscribers.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0, -1
    return int(row["lo"]), int(row["hi"])


def max_radius_km(slots: DataFrame, divisor: float) -> float | None:
    """Largest usable geofence radius in kilometres (one small aggregate)."""
    usable = slots.filter(F.col("target_radius").isNotNull() & ~F.isnan("target_radius")
                          & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    row = usable.agg(F.max("target_radius").alias("r")).first()
    return None if row is None or row["r"] is None else float(row["r"]) * float(divisor)


def slot_lookups(slots: DataFrame, pairs: DataFrame, age_lo: int, age_hi: int, use_gender: bool):
    """Earliest slot per targeted domain and per (category, age[, gender])."""
    usable = pairs.filter(F.col("domain").isNotNull() & (F.col("domain") != "")).select(
        F.col("store_id").alias("_pair_store"), F.col("domain").alias("dom_key"))
    s = slots.select("slot", "store_id")
    doms = (usable.join(s, usable._pair_store == s.store_id, "inner")
            .groupBy("dom_key").agg(F.min("slot").alias("dom_slot")))
    first = F.greatest(F.col("min_age"), F.lit(age_lo))
    last = F.least(F.col("max_age"), F.lit(age_hi))
    cols = [F.col("target_category").alias("cat_key"), F.explode(F.sequence(first, last)).alias("age_key")]
    keys = ["cat_key", "age_key"]
    if use_gender:
        cols.append(F.col("target_gender").alias("gender_key"))
        keys.append("gender_key")
    cats = (slots.filter(F.col("min_age").isNotNull() & F.col("max_age").isNotNull() & (first <= last))
            .select(*cols, "slot").groupBy(*keys).agg(F.min("slot").alias("cat_slot")))
    return doms, cats


def covering_lookup(store_cells: DataFrame, grid: Grid, divisor: float, age_lo: int, age_hi: int,
                     use_gender: bool) -> DataFrame:
    """Earliest slot per (cell, age) whose geofence contains the whole cell.

    Every event of that cell and age meets that store's location test, so
    its location hit is at most that slot and the grid join only has to look
    at earlier slots. This bounds the candidates of events that have no
    domain or category hit. With gender targeting only stores open to every
    gender count, which keeps the bound valid.
    """
    c = F.col
    inside = cell_fully_inside(store_cells, "s_latitude", "s_longitude",
                               c("s_target_radius") * F.lit(float(divisor)), grid, "_scell", divisor)
    full = store_cells.filter(inside & c("s_min_age").isNotNull() & c("s_max_age").isNotNull())
    if use_gender:
        full = full.filter(c("s_target_gender").isNull())
    first = F.greatest(c("s_min_age"), F.lit(age_lo))
    last = F.least(c("s_max_age"), F.lit(age_hi))
    banded = full.filter(first <= last).select(c("_scell").alias("cover_cell"),
                                               F.explode(F.sequence(first, last)).alias("cover_age"), "s_slot")
    return banded.groupBy("cover_cell", "cover_age").agg(F.min("s_slot").alias("_cover"))


@dataclass
class CampaignTables:
    """What targeting looks up about campaigns; events play no part in it.

    ``near`` has the stores that may win in each grid cell and ``covers`` the
    first store that covers the whole cell. ``stored`` are the checkpoints.
    """

    by_domain: DataFrame
    by_category: DataFrame
    near: DataFrame
    names: DataFrame
    covers: DataFrame
    stored: tuple[DataFrame, ...]

    def release(self) -> None:
        """Delete the checkpoints, once no run needs the tables any more."""
        for df in self.stored:
            remove_checkpoint(df)


def campaign_tables(slots: DataFrame, pairs: DataFrame, age_range: tuple[int, int], grid: Grid, divisor: float = 100.0,
                    use_gender: bool = False, reused: bool = False) -> CampaignTables:
    """Work out the campaign side of targeting for subscribers of ``age_range``.

    With ``reused`` every table is stored, so that several runs of
    ``assign_vouchers`` read the tables instead of working them out again.
    """
    c = F.col
    doms, cats = slot_lookups(slots, pairs, *age_range, use_gender)
    st = circle_cells(
        slots.select(*[c(x).alias(f"s_{x}") for x in
                       ["slot", "latitude", "longitude", "target_radius", "min_age", "max_age", "target_gender"]]),
        "s_latitude", "s_longitude", c("s_target_radius") * F.lit(float(divisor)), grid, "_scell")
    # Small, and read by the cover lookup, the pruning and their counts.
    checkpoint_root(slots.sparkSession)
    cells = st.checkpoint()
    names = slots.select(c("slot").alias("_win_slot"), "store_id", "store_name")
    covers = covering_lookup(in_crowded_cells(cells), grid, divisor, *age_range, use_gender)
    stored = (cells,)
    if reused:
        covers = covers.checkpoint()
    near = possible_winners(cells, covers, *age_range)
    if reused:
        doms, cats, near, names = (df.checkpoint() for df in (doms, cats, near, names))
        remove_checkpoint(cells)
        stored = (doms, cats, near, names, covers)
    return CampaignTables(*broadcast_small([doms, cats, near, names, covers], max_bytes=LOOKUP_BYTES), stored)


def assign_vouchers(events: DataFrame, subscribers: DataFrame, slots: DataFrame, pairs: DataFrame,
                    divisor: float = 100.0, use_gender: bool = False, key: str | list[str] = "event_id",
                    keep_all: bool = False, age_range: tuple[int, int] | None = None,
                    grid: Grid | None = None, hot: list | None = None, salts: int | None = None,
                    latest_subscribers: bool = False, tables: CampaignTables | None = None) -> Targeting:
    """First-match targeting of ``events`` against campaign ``slots``.

    ``slots`` comes from ``campaign_slots`` (or ``shadowed_slots``); ``pairs``
    are (store_id, domain) targeting pairs keyed by the effective store id.
    ``divisor`` scales haversine kilometres before the radius test (100 is
    the system's km/100 unit, 1 true kilometres). With ``use_gender`` the
    location and category rules also honour ``target_gender``. Subscribers
    are matched by their first delivered row, or with ``latest_subscribers``
    by their latest one. Several runs with the same campaigns, ages, grid and
    rules can share their ``tables`` (see ``campaign_tables``).

    Plan: events are joined to the first subscriber row per number, salted
    on hot numbers (``hot``, found from a sample when not given) so that a
    very busy line is spread over ``salts`` tasks (default: all). The domain and category
    lookups add their candidate slots as columns; the grid join yields the
    earliest location slot per event, aggregated right after the join. The
    events are hash-partitioned once on (msisdn, salt); the subscriber join,
    the location aggregate, its join back and the final de-duplication of
    replayed copies all reuse that partitioning, so the wide event rows are
    shuffled exactly once whether the subscriber side is broadcast or not.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grid = grid or grid_for_radii(max_radius_km(slots, divisor))
    if hot is None:
        hot = hot_keys(events, "msisdn")
    own = ()
    if tables is None:
        tables = campaign_tables(slots, pairs, age_range if age_range is not None else subscriber_age_range(subscribers),
                                 grid, divisor, use_gender)
        own = tables.stored
    doms, cats, st, names, covers = tables.by_domain, tables.by_category, tables.near, tables.names, tables.covers

    one_row = latest_subscriber_rows if latest_subscribers else first_subscriber_rows
    subs = one_row(subscribers).select("msisdn", "age", "gender", F.lit(True).alias("known"))
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = salts or int(parts)
    ev = salt_rows(events, "msisdn", hot, salts, keys).repartition(parts, "msisdn", SALT)
    # Left as it is, by number alone, the subscribers' partitioning would be taken for the events too and undo the salting.
    subs = replicate_hot(subs, "msisdn", hot, salts).repartition(parts, "msisdn", SALT)
    ev = ev.join(subs, ["msisdn", SALT], "left" if keep_all else "inner")
    ev = parse_event_fields(ev.withColumn("known", F.coalesce(F.col("known"), F.lit(False))))
    elig = F.col("known") & F.col("age").isNotNull() & F.col("reject_reason").isNull()

    c = F.col
    ev = ev.withColumn("_dom", F.when(elig, F.col("domain")))
    ev = ev.join(doms, ev._dom == doms.dom_key, "left").drop("dom_key", "_dom")
    ev = ev.withColumn("_age", F.when(elig, F.col("age")))
    cat_match = lambda t: ev.new_category.eqNullSafe(t.cat_key) & (ev._age == t.age_key)
    if use_gender:
        anyone = cats.filter(F.col("gender_key").isNull()).drop("gender_key")
        ev = ev.join(anyone, cat_match(anyone), "left").drop("cat_key", "age_key")
        targeted = cats.filter(F.col("gender_key").isNotNull()).withColumnRenamed("cat_slot", "_cat_g")
        ev = ev.join(targeted, cat_match(targeted) & (ev.gender == targeted.gender_key), "left").drop(
            "cat_key", "age_key", "gender_key")
        ev = ev.withColumn("cat_slot", F.least("cat_slot", "_cat_g")).drop("_cat_g")
    else:
        ev = ev.join(cats, cat_match(cats), "left").drop("cat_key", "age_key")
    ev = ev.drop("_age").withColumn("_bound", F.least("dom_slot", "cat_slot"))
    # Both the location probe and the final rows read these prepared events.
    # A reliable checkpoint (in the shared checkpoint folder) computes them
    # once, keeps their partitioning and cuts the lineage, so a lost
    # executor does not recompute the joins.
    checkpoint_root(ev.sparkSession)
    ev = prepared = ev.checkpoint(eager=True)

    ekeys = ["msisdn", SALT, *keys]
    probe = point_cell(ev.filter(elig).select(*ekeys, "lat", "lon", "age", "gender", "_bound"),
                       "lat", "lon", grid, "_cell")
    probe = probe.join(covers, (probe._cell == covers.cover_cell) & (probe.age == covers.cover_age), "left").drop(
        "cover_cell", "cover_age")
    cond = ((c("_cell") == c("_scell")) & (c("_bound").isNull() | (c("s_slot") <= c("_bound")))
            & (c("_cover").isNull() | (c("s_slot") < c("_cover")))
            & age_in_band(c("age"), c("s_min_age"), c("s_max_age")))
    if use_gender:
        cond = cond & gender_matches(c("gender"), c("s_target_gender"))
    dist = haversine(c("lat"), c("lon"), c("s_latitude"), c("s_longitude"), divisor)
    cond = cond & within_radius(dist, c("s_target_radius"))
    found = probe.join(st, cond, "inner").groupBy(*ekeys).agg(F.min("s_slot").alias("_found"))
    covered = probe.filter(c("_cover").isNotNull() & (c("_bound").isNull() | (c("_cover") <= c("_bound"))))
    loc = (covered.select(*ekeys, c("_cover").alias("_found")).unionByName(found)
           .groupBy(*ekeys).agg(F.min("_found").alias("loc_slot")))

    scored = ev.drop("_bound").join(loc, ekeys, "left").distinct()

    def ranked(slot: str, prio: int) -> Column:
        return F.when(c(slot).isNotNull(), F.struct(c(slot).alias("slot"), F.lit(prio).alias("prio")))

    best = F.least(ranked("loc_slot", LOCATION), ranked("dom_slot", DOMAIN), ranked("cat_slot", CATEGORY))
    scored = scored.withColumn("_best", best).withColumn("_win_slot", c("_best.slot"))
    scored = scored.join(names, "_win_slot", "left")
    type_ad = (F.when(c("_best.prio") == LOCATION, F.lit(TYPE_AD[LOCATION]))
               .when(c("_best.prio") == DOMAIN, F.lit(TYPE_AD[DOMAIN]))
               .when(c("_best.prio") == CATEGORY, F.lit(TYPE_AD[CATEGORY])))
    outcome = (F.when(~c("known"), F.lit("unknown_subscriber"))
               .when(c("age").isNull(), F.lit("no_age"))
               .when(c("reject_reason").isNotNull(), F.lit("rejected"))
               .when(c("_best").isNull(), F.lit("no_match"))
               .otherwise(F.concat(F.lit("voucher_type_"), type_ad.cast("string"))))
    scored = (scored.withColumns({"type_ad": F.when(c("_best").isNotNull(), type_ad), "outcome": outcome})
              .drop("_best", "_win_slot", "loc_slot", "dom_slot", "cat_slot", SALT))

    vouchers = voucher_rows(scored.filter(c("type_ad").isNotNull()), keys)
    rejected = scored.filter(c("known") & c("age").isNotNull() & c("reject_reason").isNotNull())
    return Targeting(events=scored, vouchers=vouchers, rejected=rejected, stored=(*own, prepared))


def voucher_rows(matches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The voucher layout: event fields, store, subscriber gender and age, rule.

    Text fields go through ``blank_to_null`` so empty text is logged as null.
    """
    keys = keys or ["event_id"]
    text = ["msisdn", "province_name", "province_id", "new_category", "domain"]
    return matches.select(
        *keys,
        *[blank_to_null(F.col(c)).alias(c) for c in text],
        F.col("store_id").cast("long").alias("store_id"),
        blank_to_null(F.col("store_name")).alias("store_name"),
        blank_to_null(F.col("gender")).alias("gender"),
        F.col("age").cast("int").alias("age"),
        F.col("type_ad").cast("int").alias("type_ad"),
    )
