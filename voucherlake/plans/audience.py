"""Who the campaigns reach, whom they could reach, and positions that cannot be true."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucherlake.functions.cleaning import clean_phone, worked_out_once
from voucherlake.functions.geo import haversine
from voucherlake.operators.skew import hot_keys
from voucherlake.plans.silver import clean_events, clean_fields, subscriber_interests
from voucherlake.session import job_dir
from voucherlake.sources.tables import read_input, read_inputs


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ----------------------------------------------------------------- positions

def consecutive_positions(positions: DataFrame, hot: Sequence[str] = (), part_seconds: int = 600) -> DataFrame:
    """Each position with the one before it of the same number (``previous``, a struct; null for the first).

    Numbers in ``hot`` have too many positions for one task. Theirs are cut
    into parts of ``part_seconds``, and the last position of each part is
    handed on to the next one.
    """
    c, fields = F.col, ["event_time", "event_id", "latitude", "longitude"]
    is_hot = c("msisdn").isin(*hot) if hot else F.lit(False)
    parts = positions.withColumn("_part", F.when(is_hot, F.floor(F.unix_seconds("event_time") / part_seconds)).otherwise(0)).withColumn(
        "_handed_on", F.lit(False))
    if hot:
        last = parts.filter(is_hot).groupBy("msisdn", "_part").agg(F.max(F.struct(*fields)).alias("_last"))
        before = last.withColumn("_last", F.lag("_last").over(Window.partitionBy("msisdn").orderBy("_part"))).filter("_last IS NOT NULL")
        parts = parts.unionByName(before.select("msisdn", "_part", "_last.*", F.lit(True).alias("_handed_on")))
    order = Window.partitionBy("msisdn", "_part").orderBy("event_time", "event_id")
    return parts.withColumn("previous", F.lag(F.struct(*fields)).over(order)).filter(~c("_handed_on")).drop("_part", "_handed_on")


def impossible_moves(spark: SparkSession, root: str, km_per_hour: float = 1000.0, least_km: float = 50.0) -> DataFrame:
    """Moves of a phone number that are faster than anyone travels.

    Short distances are left out, since cell positions jump. A replayed event
    stands right after itself and so never moves.
    """
    seen = clean_fields(read_input(spark, root, "dpi_events")).select("event_id", "msisdn", "event_time", "latitude", "longitude")
    positions = worked_out_once(seen, "latitude", "longitude").dropna()
    moves = consecutive_positions(positions, hot_keys(seen, "msisdn")).select(
        "event_id", F.col("previous.event_id").alias("previous_event_id"), "msisdn",
        haversine(F.col("previous.latitude"), F.col("previous.longitude"), F.col("latitude"), F.col("longitude"), 1.0).alias("distance_km"),
        ((F.unix_micros("event_time") - F.unix_micros("previous.event_time")) / 1e6).alias("seconds"))
    return worked_out_once(moves, "distance_km").filter((F.col("distance_km") > least_km) & (F.col("distance_km") > km_per_hour * F.col("seconds") / 3600))


# ----------------------------------------------------------------- campaigns

def campaigns_to_renew(spark: SparkSession, root: str, most: int = 20) -> DataFrame:
    """Campaigns chosen one by one, each adding the most subscribers that no earlier choice reached.

    Subscribers reached by the same set of stores count as one group, and the
    groups are stored once. Each choice is one small aggregate over those that
    no chosen store has reached; only its winner comes to the driver.
    """
    log, campaigns = read_inputs(spark, root, "voucher_log", "campaigns")
    reached = log.filter(F.col("msisdn").isNotNull()).select("store_id", "msisdn").distinct().join(campaigns, "store_id", "left_semi")
    groups = _stored(reached.groupBy("msisdn").agg(F.array_sort(F.collect_set("store_id")).alias("stores")).groupBy("stores").agg(
        F.count(F.lit(1)).alias("n")), os.path.join(job_dir(spark, "renewals"), "store_sets"))

    def reach(of: DataFrame) -> DataFrame:
        return of.select(F.explode("stores").alias("store_id"), "n").groupBy("store_id").agg(F.sum("n").alias("n"))

    chosen: list[tuple[int, int]] = []
    while len(chosen) < most:
        taken = F.array(*[F.lit(s).cast("long") for s, _ in chosen])
        left = groups.filter(~F.arrays_overlap("stores", taken)) if chosen else groups
        best = reach(left).orderBy(F.col("n").desc(), "store_id").first()
        if best is None:
            break
        chosen.append((best["store_id"], best["n"]))
    all_reached = {r["store_id"]: r["n"] for r in reach(groups).filter(F.col("store_id").isin([s for s, _ in chosen])).collect()}
    rows, total = [], 0
    for position, (store, added) in enumerate(chosen, 1):
        total += added
        rows.append((position, store, all_reached[store], added, total))
    return spark.createDataFrame(rows, "position int, store_id long, subscribers long, added long, total long")


def suggest_target_domains(spark: SparkSession, root: str, per_store: int = 3) -> DataFrame:
    """Domains that a campaign's voucher takers visit more often than subscribers in general.

    Only domains of the campaign's category are considered, ranked by how many
    more takers visited them than the same number of average subscribers would.

    The few busiest numbers take most vouchers and visit most domains, so they
    are never paired with both. Each is one bit: stores know which of them took
    a voucher, domains which of them came. Of the domains that the same busy
    numbers visited only the least popular can be suggested for those alone.
    """
    c = F.col
    events, catalog, log, campaigns = read_inputs(spark, root, "dpi_events", "domain_catalog", "voucher_log", "campaigns")
    out = job_dir(spark, "target_domains")
    visits = _stored(clean_events(events, catalog).select("msisdn", "category", "domain").dropna(subset=["msisdn", "category"]).distinct(),
                     os.path.join(out, "visits"))
    visitors = visits.select("msisdn").distinct()
    everyone = F.lit(visitors.count()).cast("decimal(19,0)")
    takers = _stored(log.select("store_id", clean_phone(c("msisdn")).alias("msisdn")).distinct().join(visitors, "msisdn", "left_semi")
                     .join(campaigns.select("store_id", c("target_category").alias("category")), "store_id"), os.path.join(out, "takers"))

    busiest = _busiest(takers, visits)
    bit = sum((F.when(c("msisdn") == number, 1 << i).otherwise(0) for i, number in enumerate(busiest)), F.lit(0))
    taken = takers.groupBy("store_id", "category").agg(F.count(F.lit(1)).alias("_takers"), F.bit_or(bit).alias("_busy"))
    popular = visits.groupBy("category", "domain").agg(F.count(F.lit(1)).alias("_all"), F.bit_or(bit).alias("_came"))
    seen = takers.filter(bit == 0).join(visits.filter(bit == 0), ["msisdn", "category"]).groupBy("store_id", "category", "domain").agg(
        F.count(F.lit(1)).alias("_others"))
    least = F.row_number().over(Window.partitionBy("category", "_came").orderBy("_all", "domain"))
    alone = popular.filter("_came != 0").withColumn("_place", least).filter(c("_place") <= per_store).drop("_place")

    # Whole numbers, so that ties are exact: visitors minus expected, times everyone.
    surplus = c("visitors").cast("decimal(19,0)") * everyone - c("_takers").cast("decimal(19,0)") * c("_all")
    place = F.row_number().over(Window.partitionBy("store_id").orderBy(c("_surplus").desc(), "domain"))

    def rated(pairs: DataFrame, others: Column) -> DataFrame:
        came = others + F.bit_count(c("_busy").bitwiseAND(c("_came")))
        return pairs.withColumn("visitors", came.cast("long")).withColumn("_surplus", surplus).filter("visitors > 0 AND _surplus > 0").select(
            "store_id", "domain", "visitors", "_surplus", "_takers", "_all")

    def first(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", place).filter(c("rank") <= per_store)

    by_others = first(rated(seen.join(taken, ["store_id", "category"]).join(popular, ["category", "domain"]), c("_others"))).drop("rank")
    by_busy = rated(taken.filter("_busy != 0").join(alone, "category"), F.lit(0))
    # A domain may come both ways; the greater number counts all its visitors.
    found = by_others.unionByName(by_busy).groupBy("store_id", "domain", "_takers", "_all").agg(
        F.max("visitors").alias("visitors"), F.max("_surplus").alias("_surplus"))
    return first(found).select("store_id", "rank", "domain", "visitors", (c("_takers") * c("_all") / everyone.cast("double")).alias("expected"))


def _busiest(takers: DataFrame, visits: DataFrame, most: int = 5) -> list[str]:
    """The numbers that would bring the most pairs of a store and a domain."""
    per_number = lambda df, name: df.groupBy("msisdn", "category").agg(F.count(F.lit(1)).alias(name))
    pairs = per_number(takers, "_stores").join(per_number(visits, "_domains"), ["msisdn", "category"]).groupBy("msisdn").agg(
        F.sum(F.col("_stores") * F.col("_domains")).alias("_pairs"))
    return [r["msisdn"] for r in pairs.orderBy(F.col("_pairs").desc(), "msisdn").limit(most).collect()]


# ----------------------------------------------------------------- segments

def nearest_centre(profile: Column, centres: Sequence[Sequence[float]]) -> Column:
    """``distance`` (squared) and ``segment`` (from 1) of the centre nearest to a profile; ties go to the first."""
    def distance(centre: Sequence[float]) -> Column:
        squares = F.zip_with(profile, F.array(*[F.lit(float(x)) for x in centre]), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)
    return F.array_min(F.array(*[F.struct(distance(x).alias("distance"), F.lit(i).alias("segment")) for i, x in enumerate(centres, 1)]))


def find_centres(profiles: DataFrame, k: int, starts: int = 8) -> list[list[float]]:
    """``k`` centres for ``profiles`` (distinct ``profile`` arrays, ``n`` of each), the best of several starts.

    With no more than ``k`` profiles each is its own centre.
    """
    few = [list(r["profile"]) for r in profiles.select("profile").limit(k + 1).collect()]
    if len(few) <= k:
        return sorted(few)
    points = profiles.select(array_to_vector("profile").alias("features"), F.col("n").cast("double").alias("n"))
    models = [KMeans(k=k, weightCol="n", seed=seed, maxIter=40).fit(points) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    centres = [[float(x) for x in centre] for centre in best.clusterCenters()]
    while True:  # a segment that nobody is in takes the profile farthest from its own centre
        near = profiles.select("profile", nearest_centre(F.col("profile"), centres).alias("near"))
        used = {r[0] for r in near.select("near.segment").distinct().collect()}
        centres = [x for i, x in enumerate(centres, 1) if i in used]
        if len(centres) == k:
            return centres
        centres.append(list(near.orderBy(F.col("near.distance").desc(), "profile").first()["profile"]))
        centres += [centres[-1]] * (k - len(centres))  # further places stay unused until the next turn


def audience_segments(spark: SparkSession, root: str, segments: int = 8, out_dir: str | None = None) -> DataFrame:
    """Phone numbers grouped by the shares of the catalogue categories in their visits.

    ``out_dir`` (default: a new folder) keeps ``centres``, to assign new
    numbers with :func:`nearest_centre`, and ``summary``, the size and mean
    shares of each segment.
    """
    out = out_dir or job_dir(spark, "segments")
    shares = _stored(subscriber_interests(spark, root).select("msisdn", "category", "share"), os.path.join(out, "shares"))
    categories = sorted(r[0] for r in shares.select("category").distinct().collect())  # the catalogue's, a short list
    own = F.map_from_entries(F.collect_list(F.struct("category", "share")))
    profile = F.array(*[F.coalesce(F.try_element_at("_own", F.lit(name)), F.lit(0.0)) for name in categories]).cast("array<double>")
    people = shares.groupBy("msisdn").agg(own.alias("_own")).select("msisdn", profile.alias("profile"))
    profiles = _stored(people.groupBy("profile").agg(F.count(F.lit(1)).alias("n")), os.path.join(out, "profiles"))
    centres = find_centres(profiles, segments)
    spark.createDataFrame([(i, name, x) for i, centre in enumerate(centres, 1) for name, x in zip(categories, centre)],
                          "segment int, category string, share double").write.parquet(os.path.join(out, "centres"))
    segment = nearest_centre(F.col("profile"), centres)["segment"] if centres else F.lit(None).cast("int")
    placed = _stored(people.select("msisdn", segment.alias("segment"), "profile"), os.path.join(out, "members"))
    means = [F.avg(F.col("profile")[i]).alias(f"share_{i}") for i in range(len(categories))]
    summary = placed.groupBy("segment").agg(F.count(F.lit(1)).alias("members"), *means)
    mean_shares = F.map_from_arrays(F.array(*[F.lit(name) for name in categories]).cast("array<string>"),
                                    F.array(*[F.col(f"share_{i}") for i in range(len(categories))]).cast("array<double>"))
    summary.select("segment", "members", mean_shares.alias("mean_shares")).write.parquet(os.path.join(out, "summary"))
    return placed.select("msisdn", "segment")
