"""Erasing people who ask for it from every table that holds their phone number."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlake.functions.cleaning import clean_phone
from voucherlake.functions.json import decode_events
from voucherlake.operators.event_table import add_events
from voucherlake.plans.feed import bad_coordinate_events
from voucherlake.plans.gold import refresh_top_domains
from voucherlake.plans.silver import clean_events
from voucherlake.session import job_dir
from voucherlake.sources.tables import read_input, table_path

MESSAGE = ["topic_partition", "msg_offset"]


def without_numbers(rows: DataFrame, requested: DataFrame) -> DataFrame:
    """The rows whose ``msisdn``, however written, is not among the ``number`` values of ``requested``."""
    return rows.join(requested, clean_phone(rows["msisdn"]) == requested["number"], "left_anti")


def messages_without_numbers(messages: DataFrame, requested: DataFrame) -> DataFrame:
    """The messages that carry no requested number; in a corrupt one any run of digits may be a number."""
    runs = F.regexp_extract_all("payload", F.lit("([0-9]+)"))
    decoded = messages.select(*MESSAGE, "payload", decode_events(F.col("payload")).alias("_m"))
    numbers = decoded.select(*MESSAGE, F.explode(F.when(F.col("_m.status") == "corrupt", runs).otherwise(F.array("_m.msisdn"))).alias("_n"))
    naming = numbers.join(requested, clean_phone(F.col("_n")) == requested["number"], "left_semi").select(*MESSAGE).distinct()
    return messages.join(naming, MESSAGE, "left_anti")


def erase_subscribers(spark: SparkSession, root: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write all tables anew without the people in ``requests`` (``msisdn``); the rows erased per table.

    ``out_dir`` (default: a new folder) must be new. It gets the four tables
    that hold phone numbers, and ``silver``, ``quarantine`` and ``top_domains``
    made from what is left. None of them has a history, so no earlier commit
    shows an erased row. The tables under ``root`` are not touched: drop them
    once their readers use the new ones.
    """
    out = out_dir or job_dir(spark, "erasure")
    numbers = requests.select(clean_phone(F.col("msisdn")).alias("number")).dropna().distinct()
    numbers.write.parquet(kept := os.path.join(job_dir(spark, "erasure_requests"), "numbers"))
    requested = spark.read.schema(numbers.schema).parquet(kept)
    counts = []
    for name in ("subscribers", "dpi_events", "dpi_messages", "voucher_log"):
        rows = read_input(spark, root, name)
        left = messages_without_numbers(rows, requested) if name == "dpi_messages" else without_numbers(rows, requested)
        left.select(*rows.columns).write.parquet(table_path(out, name))
        before = rows.count()
        counts.append((name, before, before - read_input(spark, out, name).count()))
    events = read_input(spark, out, "dpi_events")
    add_events(clean_events(events, read_input(spark, root, "domain_catalog")), os.path.join(out, "silver"))
    bad_coordinate_events(events).write.parquet(os.path.join(out, "quarantine"))
    refresh_top_domains(spark, out, os.path.join(out, "top_domains"))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_erased long")
