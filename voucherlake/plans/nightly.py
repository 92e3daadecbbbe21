"""The nightly batch: grant vouchers, log them, refresh the gold ranking, report how its leaders moved."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voucherlake.operators import keyed, ranking
from voucherlake.operators.ordering import dense_index
from voucherlake.operators.voucher_log import COMMIT_NO, append_once, read_voucher_log
from voucherlake.plans.feed import bad_coordinate_events
from voucherlake.plans.gold import GOLD_KEYS, GOLD_SCHEMA
from voucherlake.plans.targeting import target
from voucherlake.schemas import GOLD_COLUMNS, VOUCHER_COLUMNS
from voucherlake.session import job_dir
from voucherlake.sources.tables import read_inputs


def _greatest_id(log: DataFrame) -> int:
    return log.agg(F.max("id")).first()[0] or 0


def nightly_voucher_run(spark: SparkSession, root: str, out_dir: str | None = None, night: int = 1, k: int = 5) -> DataFrame:
    """Run one night's batch; the leaders before and after it.

    ``out_dir`` (default: a new folder) holds the vouchers added to the
    delivered log, the quarantine and the gold table. ``night`` numbers the
    commit in all three: a night that failed is run again under its number
    and replaces what it had written, and a later night skips events that an
    earlier one has logged.
    """
    out = out_dir or job_dir(spark, "nightly")
    added_path, quarantine, gold = (os.path.join(out, name) for name in ("voucher_log", "quarantine", "top_domains"))
    events, log = read_inputs(spark, root, "dpi_events", "voucher_log")
    within = tuple(events.agg(F.min("event_id"), F.max("event_id")).first())
    within = None if within[0] is None else within
    append_once(bad_coordinate_events(events), quarantine, night, within=within)

    granted = target(spark, root).vouchers.select(*VOUCHER_COLUMNS, F.current_timestamp().alias("created_at"))
    last_id = _greatest_id(log)
    if keyed.table_exists(spark, added_path):
        earlier = spark.read.schema(f"id long, {COMMIT_NO} int").parquet(added_path).filter(F.col(COMMIT_NO) < night)
        last_id = max(last_id, _greatest_id(earlier))
    numbered = dense_index(granted, ["event_id"], start=last_id, name="id")
    append_once(numbered, added_path, night, within=within)
    added = read_voucher_log(spark, added_path, numbered.schema).filter(F.col(COMMIT_NO) <= night)

    c = F.col
    counts = ranking.domain_access_counts(log).select(*GOLD_KEYS, c("access_count").alias("previous_count"), "access_count").unionByName(
        ranking.domain_access_counts(added).select(*GOLD_KEYS, F.lit(0).cast("long").alias("previous_count"), "access_count"))
    counts = counts.groupBy(*GOLD_KEYS).agg(F.sum("previous_count").alias("previous_count"), F.sum("access_count").alias("access_count"))
    place = {name: F.rank().over(Window.partitionBy("new_category").orderBy(c(count).desc())).cast("int")
             for name, count in (("previous_rank", "previous_count"), ("rank", "access_count"))}
    ranked = counts.withColumns(place)
    moved = ranked.select(
        *GOLD_KEYS, "previous_count", "access_count",
        F.when((c("previous_rank") <= k) & (c("previous_count") > 0), c("previous_rank")).alias("previous_rank"),
        F.when(c("rank") <= k, c("rank")).alias("rank")).filter(c("previous_rank").isNotNull() | c("rank").isNotNull())
    report = os.path.join(out, "reports", f"night={night}")
    moved.write.mode("overwrite").parquet(report)
    moved = spark.read.schema(moved.schema).parquet(report)
    keyed.upsert(moved.filter(c("rank").isNotNull()).select(*GOLD_COLUMNS), gold, GOLD_KEYS, ["access_count"], night,
                 delete_missing=True, schema=GOLD_SCHEMA)
    return moved
