"""Dimension loads and campaign-side reports.

Loaded tables live under a warehouse folder and are written insert-only:
a load appends only keys that are not stored yet, so loading the same
inputs again leaves every table unchanged.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlake.functions.cleaning import domain_key, domains_to_text, with_ingest_time
from voucherlake.operators import dimensions as dim
from voucherlake.operators import keyed
from voucherlake.operators.ordering import dense_index, first_k
from voucherlake.operators.targeting import latest_subscriber_rows, store_domain_sets
from voucherlake.schemas import CAMPAIGN_DOMAINS, CAMPAIGNS
from voucherlake.session import job_dir
from voucherlake.sources.tables import read_input

LOADED_SUBSCRIBERS = T.StructType([
    T.StructField("msisdn", T.StringType()), T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("load_id", T.IntegerType()), T.StructField("line_no", T.LongType()),
])
LOADED_DOMAINS = T.StructType([
    T.StructField("domain_key", T.StringType()), T.StructField("domain", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("load_id", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
])
DIMENSION_TABLES = {
    "subscribers": (LOADED_SUBSCRIBERS, "msisdn"),
    "domain_catalog": (LOADED_DOMAINS, "domain_key"),
    "campaigns": (CAMPAIGNS, "store_id"),
    "campaign_domains": (CAMPAIGN_DOMAINS, "id"),
}


def ensure_tables(spark: SparkSession, warehouse: str) -> None:
    """Create each dimension table, empty and typed, if it does not exist yet."""
    for name, (schema, _) in DIMENSION_TABLES.items():
        path = os.path.join(warehouse, name)
        if not keyed.table_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_loaded(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    schema, _ = DIMENSION_TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(warehouse, name))


def append_new(spark: SparkSession, warehouse: str, name: str, rows: DataFrame) -> None:
    """Insert-if-absent: append the rows whose key the table does not hold."""
    schema, key = DIMENSION_TABLES[name]
    new = dim.insert_ignore(read_loaded(spark, warehouse, name), rows.select(*schema.names), key)
    new.write.mode("append").parquet(os.path.join(warehouse, name))


def load_dimensions_into(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Load the four dimension tables from the raw rows under ``root``.

    Subscribers: first delivered row per exact msisdn, conformed. Catalogue:
    first row per case-insensitive domain. Campaigns: every row. Pairs: rows
    whose store is null or known; orphans go to ``rejected_pairs``.
    Returns rows read and rows loaded per table.
    """
    ensure_tables(spark, warehouse)
    subs, catalog, campaigns, pairs = (read_input(spark, root, n) for n in DIMENSION_TABLES)
    append_new(spark, warehouse, "subscribers", dim.loadable_subscribers(subs))
    append_new(spark, warehouse, "domain_catalog", dim.loadable_domains(catalog))
    append_new(spark, warehouse, "campaigns", campaigns)
    known_pairs, orphans = dim.enforce_foreign_key(pairs, read_loaded(spark, warehouse, "campaigns"), "store_id")
    append_new(spark, warehouse, "campaign_domains", known_pairs)
    orphans.write.mode("overwrite").parquet(os.path.join(warehouse, "rejected_pairs"))
    counts = [(name, raw.count(), read_loaded(spark, warehouse, name).count())
              for name, raw in zip(DIMENSION_TABLES, (subs, catalog, campaigns, pairs))]
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_loaded bigint")


def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load all dimension tables twice into a fresh warehouse; the counts after.

    The second load must leave every table as the first left it.
    """
    warehouse = job_dir(spark, "warehouse")
    load_dimensions_into(spark, root, warehouse).collect()
    return load_dimensions_into(spark, root, warehouse)


def _load_twice(spark: SparkSession, root: str, name: str, rows_of) -> DataFrame:
    warehouse = job_dir(spark, "warehouse")
    ensure_tables(spark, warehouse)
    raw = read_input(spark, root, name)
    for _ in range(2):
        append_new(spark, warehouse, name, rows_of(raw))
    return read_loaded(spark, warehouse, name)


def load_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Insert-if-absent subscriber load: first row per exact msisdn, conformed."""
    return _load_twice(spark, root, "subscribers", dim.loadable_subscribers)


def load_domain_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Insert-if-absent catalogue load under a lower-cased domain key."""
    return _load_twice(spark, root, "domain_catalog", dim.loadable_domains).select(
        "domain_key", "domain", "category")


def current_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Latest-wins subscriber view: greatest (load_id, line_no) per exact msisdn."""
    return latest_subscriber_rows(read_input(spark, root, "subscribers"))


def subscriber_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery row whose (age, gender) differs from the number's previous row."""
    from pyspark.sql import Window
    subs = read_input(spark, root, "subscribers").distinct()
    w = Window.partitionBy("msisdn").orderBy("load_id", "line_no")
    prev = subs.withColumns({"old_age": F.lag("age").over(w), "old_gender": F.lag("gender").over(w),
                             "_has_prev": F.lag("line_no").over(w).isNotNull()})
    changed = prev.filter(F.col("_has_prev") & ~(F.col("age").eqNullSafe(F.col("old_age"))
                                                  & F.col("gender").eqNullSafe(F.col("old_gender"))))
    return changed.select("msisdn", "load_id", "line_no", "old_age", F.col("age").alias("new_age"),
                          "old_gender", F.col("gender").alias("new_gender"))


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue domains (case-insensitive) delivered with more than one category."""
    cat = read_input(spark, root, "domain_catalog").filter(F.col("domain").isNotNull() & (F.col("domain") != ""))
    grouped = cat.groupBy(domain_key(F.col("domain")).alias("domain_key")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("category")).alias("categories"))
    return grouped.filter(F.size("categories") > 1)


def assign_surrogate_ids(spark: SparkSession, root: str, start: int = 1000) -> DataFrame:
    """Dense ids for loaded catalogue keys in load order, continuing after ``start``."""
    keys = dim.loadable_domains(read_input(spark, root, "domain_catalog"))
    return dense_index(keys, ["load_id", "line_no"], start, "domain_id").select("domain_key", "domain_id")


def ingest_bronze_domains(spark: SparkSession, root: str, table: str | None = None,
                          load_time: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Keyed overwrite of the bronze domain table, stamped with one load time.

    Key: the domain exactly as written; the latest (load_id, line_no) row
    wins. Null-domain rows are set aside in ``rejected``. ``table`` is the folder
    of both tables (default: a new one), whose earlier contents and history are
    replaced.
    """
    base = table or job_dir(spark, "bronze")
    cat = read_input(spark, root, "domain_catalog")
    cat.filter(F.col("domain").isNull()).write.mode("overwrite").parquet(os.path.join(base, "rejected"))
    rows = with_ingest_time(cat.filter(F.col("domain").isNotNull()), "ts", load_time)
    path = os.path.join(base, "domains")
    keyed.overwrite_keyed(rows, path, ["domain"], ["load_id", "line_no"], 1)
    schema = T.StructType([T.StructField("domain", T.StringType()), T.StructField("category", T.StringType()),
                           T.StructField("ts", T.TimestampType())])
    return spark.read.schema(schema).parquet(path).select("domain", "category", "ts")


# ----------------------------------------------------------------- campaigns

def validate_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign rows unusable for targeting, with the first broken rule; set aside."""
    problems = dim.campaign_problems(read_input(spark, root, "campaigns"))
    path = os.path.join(job_dir(spark, "campaign_checks"), "flagged")
    problems.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enforce_store_fk(spark: SparkSession, root: str) -> DataFrame:
    """Targeting pairs pointing at campaigns that do not exist."""
    pairs, campaigns = read_input(spark, root, "campaign_domains"), read_input(spark, root, "campaigns")
    kept, orphans = dim.enforce_foreign_key(pairs, campaigns, "store_id")
    base = job_dir(spark, "pair_fk")
    kept.write.mode("overwrite").parquet(os.path.join(base, "campaign_domains"))
    return orphans.select("id", "store_id", "domain")


def campaign_domain_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, its distinct non-blank target domains, sorted; empty if none."""
    campaigns = read_input(spark, root, "campaigns").select("store_id")
    sets = store_domain_sets(read_input(spark, root, "campaign_domains"))
    out = campaigns.join(sets, "store_id", "left")
    return out.select("store_id", F.coalesce("domains", F.array().cast("array<string>")).alias("domains"))


def store_target_text(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, its target domains comma-joined as the campaign table stores them."""
    sets = campaign_domain_sets(spark, root)
    return sets.select("store_id", domains_to_text(F.col("domains")).alias("target_text"))


def sample_category_domains(spark: SparkSession, root: str, n: int = 3, seed: int = 42) -> DataFrame:
    """Per campaign, up to ``n`` catalogue domains of its category, hash-sampled, comma-joined.

    Each campaign is compared with all loaded domains of its category, but
    only those with low hashes are kept for ranking.
    """
    campaigns = read_input(spark, root, "campaigns").select("store_id", "target_category")
    catalog = dim.loadable_domains(read_input(spark, root, "domain_catalog")).select("domain", F.col("category").alias("target_category"))
    picked = dim.sample_within(campaigns, catalog, "store_id", "domain", "target_category", n, seed)
    lists = picked.groupBy("store_id").agg(F.collect_list("domain").alias("d"))
    out = campaigns.select("store_id").join(lists, "store_id", "left")
    return out.select("store_id", domains_to_text(F.coalesce("d", F.array().cast("array<string>"))).alias("sampled"))


def sample_store_domains(spark: SparkSession, root: str, n: int = 3, stores: int = 5, seed: int = 42) -> DataFrame:
    """``n`` hash-sampled catalogue domains for each of the earliest campaigns.

    Nothing is drawn when the catalogue has fewer than ``n`` domains. The
    pairs are appended to a pair table with new ids after the largest id.
    """
    campaigns = read_input(spark, root, "campaigns")
    first_ids = [r.store_id for r in first_k(campaigns, [F.col("store_id")], stores).select("store_id").collect()]
    catalog = dim.loadable_domains(read_input(spark, root, "domain_catalog")).select("domain")
    enough = catalog.count() >= n
    if not enough or not first_ids:
        return spark.createDataFrame([], "store_id bigint, domain string")
    # The store list is bounded by the ``stores`` parameter, so each catalogue
    # row fans out to at most that many candidates.
    cand = catalog.withColumn("store_id", F.explode(F.array(*[F.lit(int(i)).cast("long") for i in first_ids])))
    picked = dim.hashed_rank_sample(cand, "store_id", "domain", n, seed)
    pairs = read_input(spark, root, "campaign_domains")
    last_id = pairs.agg(F.max("id")).first()[0] or 0
    new_pairs = dense_index(picked, ["store_id", "domain"], last_id, "id").select("id", "store_id", "domain")
    # Only the new pairs are written; the table's own files stay as they are.
    new_pairs.write.mode("append").parquet(os.path.join(job_dir(spark, "pairs"), "campaign_domains"))
    return picked.select("store_id", "domain")
