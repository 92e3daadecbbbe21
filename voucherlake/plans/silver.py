"""The silver layer: cleaned probe events with their catalogue category, and profiles built on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucherlake.functions.cleaning import clean_domain, clean_phone, degrees_within, edge_trimmed
from voucherlake.operators.dimensions import loadable_domains
from voucherlake.operators.event_table import add_events, read_events
from voucherlake.operators.skew import broadcast_small
from voucherlake.session import job_dir
from voucherlake.sources.tables import read_inputs


def clean_fields(events: DataFrame) -> DataFrame:
    """Probe events with typed coordinates and one spelling per phone number and domain.

    Values that cannot be used become null; no event is left out.
    """
    c = F.col
    province = edge_trimmed(c("province_id"))
    return events.select(
        "event_id", "event_time", clean_phone(c("msisdn")).alias("msisdn"),
        degrees_within(c("latitude"), 90).alias("latitude"), degrees_within(c("longitude"), 180).alias("longitude"),
        clean_domain(c("domain")).alias("domain"), edge_trimmed(c("new_category")).alias("new_category"),
        edge_trimmed(c("province_name")).alias("province_name"),
        F.when(province.rlike(r"^[0-9]\z"), F.concat(F.lit("0"), province)).otherwise(province).alias("province_id"))


def clean_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned events with ``category``, that of the loaded catalogue row for the domain."""
    cleaned = clean_fields(events)
    (categories,) = broadcast_small([loadable_domains(catalog).select("domain_key", edge_trimmed(F.col("category")).alias("category"))])
    return cleaned.join(categories, cleaned.domain == categories.domain_key, "left").select(
        "event_id", "event_time", "msisdn", "latitude", "longitude", "domain", "category", "new_category", "province_name", "province_id")


def build_silver_events(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Add the delivered probe events to the silver table, cleaned, each event once.

    ``table`` is the table's folder (default: a new one). Running again over
    the same or overlapping deliveries adds only events that are new.
    """
    path = table or os.path.join(job_dir(spark, "silver"), "events")
    rows = clean_events(*read_inputs(spark, root, "dpi_events", "domain_catalog"))
    add_events(rows, path)
    return read_events(spark, path, rows.schema)


def category_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each phone number to each domain of the catalogue (``msisdn``, ``category``, ``domain``, ``visits``)."""
    seen = clean_events(*read_inputs(spark, root, "dpi_events", "domain_catalog")).select("event_id", "msisdn", "category", "domain")
    return (seen.filter(F.col("msisdn").isNotNull() & F.col("category").isNotNull()).distinct()
            .groupBy("msisdn", "category", "domain").agg(F.count(F.lit(1)).alias("visits")))


def subscriber_interests(spark: SparkSession, root: str) -> DataFrame:
    """Each phone number's catalogue categories by visits, with its favourite domain in each.

    Visits are counted per domain before anything is gathered by number, so
    the busiest number brings no more rows than the catalogue has domains.
    """
    visits = category_visits(spark, root).repartition("msisdn")  # all further steps keep to this partitioning
    best = F.min(F.struct(-F.col("visits"), F.col("domain").alias("domain")))
    ranked = visits.groupBy("msisdn", "category").agg(F.sum("visits").alias("visits"), best["domain"].alias("top_domain"))
    number = Window.partitionBy("msisdn")
    return ranked.select("msisdn", "category", "visits", (F.col("visits") / F.sum("visits").over(number)).alias("share"),
                         F.rank().over(number.orderBy(F.col("visits").desc())).alias("rank"), "top_domain")
