"""Probe feed jobs: publishing records as messages, decoding messages and
setting aside records that cannot be targeted."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlake.functions.cleaning import coordinate_reject_reason, domain_key
from voucherlake.functions.json import decode_events, encode_events
from voucherlake.schemas import EVENT_FIELDS
from voucherlake.session import job_dir
from voucherlake.sources.tables import read_input
from voucherlake.sources.topics import write_topic


def publish_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One keyless JSON message per probe record, one line each in a text folder.

    Null fields are written as JSON null. The messages are appended to
    ``out_dir`` (default: a new folder); they are returned with the id of
    their event, which is not part of the message.
    """
    messages = encode_events(read_input(spark, root, "dpi_events")).select("event_id", "value")
    write_topic(messages.select(F.lit(None).cast("string").alias("key"), "value"),
                out_dir or os.path.join(job_dir(spark, "topic"), "dpi_messages"))
    return messages


def decode_message_rows(messages: DataFrame) -> DataFrame:
    """Distinct messages by position, decoded into the seven probe fields and a status.

    Repeated messages are exact copies, so a hash distinct over all columns
    removes them.
    """
    distinct = messages.distinct()
    return distinct.select("topic_partition", "msg_offset", "received_at",
                           decode_events(F.col("payload")).alias("_m")).select(
        "topic_partition", "msg_offset", "received_at", "_m.status", *[f"_m.{f}" for f in EVENT_FIELDS])


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode raw topic messages; undecodable ones are also kept in a quarantine table."""
    decoded = decode_message_rows(read_input(spark, root, "dpi_messages"))
    base = job_dir(spark, "decode")
    decoded.write.mode("overwrite").partitionBy("status").parquet(os.path.join(base, "decoded"))
    out = spark.read.schema(decoded.schema).parquet(os.path.join(base, "decoded"))
    out.filter(F.col("status") == "corrupt").write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    return out.select(*decoded.columns)


def bad_coordinate_events(events: DataFrame) -> DataFrame:
    """Distinct events whose latitude or longitude cannot be read, with a reason."""
    reason = coordinate_reject_reason(F.col("latitude"), F.col("longitude"))
    return events.select("event_id", "latitude", "longitude", reason.alias("reason")).filter(
        F.col("reason").isNotNull()).distinct()


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Probe events with unreadable coordinates, written to a quarantine table."""
    bad = bad_coordinate_events(read_input(spark, root, "dpi_events"))
    path = os.path.join(job_dir(spark, "quarantine"), "bad_events")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def category_guess_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often the probe's category guess agrees with the catalogue.

    Distinct events with a non-empty domain are matched to the loaded
    catalogue by lower-cased domain (first row per key wins, as in the
    catalogue load). Per catalogue category: the events, how many carry that
    exact category as their guess, and the share. Domains missing from the
    catalogue form the null category. The catalogue side has a fixed size
    and is broadcast only after its row count is checked.
    """
    from voucherlake.operators.dimensions import loadable_domains
    from voucherlake.operators.skew import broadcast_small
    events = (read_input(spark, root, "dpi_events").filter(F.col("domain").isNotNull() & (F.col("domain") != ""))
              .select("event_id", "domain", "new_category").distinct())
    catalog = loadable_domains(read_input(spark, root, "domain_catalog")).select(
        "domain_key", F.col("category").alias("catalog_category"))
    (catalog,) = broadcast_small([catalog])
    joined = events.join(catalog, domain_key(events.domain) == catalog.domain_key, "left")
    agree = F.col("catalog_category").isNotNull() & (F.col("new_category") == F.col("catalog_category"))
    return (joined.groupBy("catalog_category")
            .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(agree, 1)).alias("agreeing"))
            .withColumn("agree_rate", F.col("agreeing") / F.col("events")))
