"""Reports over the voucher log and the probe feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucherlake.operators import ranking
from voucherlake.operators.ordering import first_k, first_k_distinct, prior_running_max
from voucherlake.sources.tables import read_input


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "voucher_log")


def _day(ts: str) -> F.Column:
    return F.to_date(F.col(ts)).alias("day")


# ----------------------------------------------------------------- voucher log

def domain_access_counts(spark: SparkSession, root: str) -> DataFrame:
    """Granted vouchers per (category, domain) over the whole log."""
    return ranking.domain_access_counts(_log(spark, root))


def rank_all_domains(spark: SparkSession, root: str) -> DataFrame:
    """Every (category, domain) with its voucher count and competition rank."""
    return ranking.rank_within(ranking.domain_access_counts(_log(spark, root)))


def top_domains_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Top five domains per category by vouchers, ties at the cut kept."""
    return ranking.top_domains_by_category(_log(spark, root))


def top_domains_domain_key(spark: SparkSession, root: str) -> DataFrame:
    """Leaders keyed by domain alone: one row per domain, the higher count winning."""
    return ranking.one_row_per_domain(ranking.top_domains_by_category(_log(spark, root)))


def campaign_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top campaigns per target category by vouchers granted, ties kept."""
    counts = _log(spark, root).groupBy("store_id").agg(F.count(F.lit(1)).alias("vouchers"))
    stores = read_input(spark, root, "campaigns").select("store_id", "target_category")
    known = counts.join(stores, "store_id", "inner")
    return ranking.top_k_with_ties(known, k, group="target_category", value="vouchers").select(
        "target_category", "store_id", "vouchers", "rank")


def voucher_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard feed: vouchers and distinct subscribers per day, store, rule, province."""
    return (_log(spark, root).groupBy(_day("created_at"), "store_id", "type_ad", "province_id")
            .agg(F.count(F.lit(1)).alias("vouchers"), F.countDistinct("msisdn").alias("subscribers")))


def vouchers_per_subscriber_day(spark: SparkSession, root: str) -> DataFrame:
    """Vouchers each number received per UTC day, for frequency-cap review."""
    return _log(spark, root).groupBy("msisdn", _day("created_at")).agg(F.count(F.lit(1)).alias("vouchers"))


def distinct_count_by(df: DataFrame, keys: list, item: str, name: str) -> DataFrame:
    """Distinct non-null ``item`` values per ``keys`` group, as a double.

    Counting is exact, so any tolerance holds. Spark plans the distinct count
    as two aggregations, first on (keys, item), which spreads a large group
    over many tasks, then a count per group. Sketches such as HyperLogLog
    lose up to tens of percent on the small groups these reports have.
    """
    return df.groupBy(*keys).agg(F.countDistinct(item).cast("double").alias(name))


def approx_reach_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subscribers reached per campaign and UTC day."""
    log = _log(spark, root).withColumn("day", F.to_date("created_at"))
    return distinct_count_by(log, ["store_id", "day"], "msisdn", "est_subscribers").select(
        "store_id", "day", "est_subscribers")


def suspected_replay_grants(spark: SparkSession, root: str, window_hours: int = 6) -> DataFrame:
    """Vouchers repeating an earlier grant's content within a few hours.

    A row is suspect when a row with a smaller id has the same content
    (nulls equal) and a creation time at most ``window_hours`` away; its
    original is the smallest such id. That is the least id in the row's
    +/- ``window_hours`` range of equal-content rows, when it is not the
    row's own id, so a range-frame window gives it without pairing rows.
    Rows are cut into time buckets of ``window_hours``; each bucket's window
    also sees copies of the two neighbouring buckets, which hold every row
    within range, so a frequent grant is spread over buckets instead of
    gathering its whole history in one task.
    """
    content = ["msisdn", "province_name", "province_id", "new_category", "domain", "store_id",
               "store_name", "gender", "age", "type_ad"]
    width = window_hours * 3600 * 1_000_000
    log = _log(spark, root).select("id", *content, F.unix_micros("created_at").alias("_t"))
    log = log.withColumn("_home", F.floor(F.col("_t") / F.lit(width)))
    spread = log.select("*", F.explode(F.array(
        F.struct((F.col("_home") - 1).alias("b"), F.lit(False).alias("own")),
        F.struct(F.col("_home").alias("b"), F.lit(True).alias("own")),
        F.struct((F.col("_home") + 1).alias("b"), F.lit(False).alias("own")))).alias("_copy"))
    w = (Window.partitionBy(*content, F.col("_copy.b")).orderBy("_t").rangeBetween(-width, width))
    earliest = spread.withColumn("_first", F.min("id").over(w)).filter(F.col("_copy.own"))
    return earliest.filter(F.col("_first") < F.col("id")).select("id", F.col("_first").alias("original_id"))


# ----------------------------------------------------------------- probe feed

def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "dpi_events")


def approx_distinct_subscribers_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Distinct phone numbers seen per province of the probe feed."""
    return distinct_count_by(_events(spark, root), ["province_id"], "msisdn", "est_subscribers").select(
        "province_id", "est_subscribers")


def approx_domain_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Domains carrying at least ``share`` of distinct probe events.

    Counts are exact: distinct (domain, event) pairs, then per domain; both
    steps aggregate before shuffling, and the per-domain result is bounded
    by the number of domains. The total is one scalar.
    """
    ev = _events(spark, root).filter(F.col("domain").isNotNull() & (F.col("domain") != ""))
    per_event = ev.select("domain", "event_id").distinct()
    counts = per_event.groupBy("domain").agg(F.count(F.lit(1)).alias("est_events"))
    total = counts.agg(F.sum("est_events")).first()[0] or 0
    return counts.filter(F.col("est_events") >= F.lit(share * total)).select("domain", "est_events")


def event_volume_by_hour_province(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per UTC hour of event time and province."""
    ev = _events(spark, root).filter(F.col("event_time").isNotNull())
    distinct = ev.select(F.date_trunc("hour", "event_time").alias("hour"), "province_id", "event_id").distinct()
    return distinct.groupBy("hour", "province_id").agg(F.count(F.lit(1)).alias("events"))


def top_subscribers_by_events(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The phone numbers producing the most distinct events, ties at the cut kept."""
    per_event = _events(spark, root).select("msisdn", "event_id").distinct()
    counts = per_event.groupBy("msisdn").agg(F.count(F.lit(1)).alias("events"))
    w = Window.orderBy(F.col("events").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


def late_event_report(spark: SparkSession, root: str, late_after_s: int = 3600) -> DataFrame:
    """How late records arrive, per UTC day, to size a stream watermark.

    Arrival order is ascending event id. A record's lateness is how far its
    event time lies behind the latest event time seen before it.
    """
    ev = (_events(spark, root).filter(F.col("event_time").isNotNull())
          .select("event_id", "event_time").distinct())
    ev = ev.withColumn("_t", F.unix_micros("event_time"))
    seen = prior_running_max(ev, "event_id", "_t", name="_prior")
    lateness = F.greatest(F.col("_prior") - F.col("_t"), F.lit(0))
    rated = seen.withColumn("_late", F.coalesce(lateness, F.lit(0)))
    return (rated.groupBy(_day("event_time"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("_late") > late_after_s * 1_000_000, 1)).alias("late_events"),
                 F.floor(F.max("_late") / 1_000_000).cast("long").alias("max_lateness_s")))


def first_events(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The first records by source id, replays counted once, for a smoke feed."""
    ev = _events(spark, root)
    out = first_k_distinct(ev, "event_id", k)
    return out.select("pos", *ev.columns)


def first_stores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The earliest campaigns by store id."""
    c = read_input(spark, root, "campaigns")
    return first_k(c, [F.col("store_id")], k).select("pos", *c.columns)
