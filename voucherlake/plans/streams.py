"""Streaming jobs over the tables under a root folder.

Each job starts its stream on the given table, drains what is available,
stops, and returns the table its sink wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voucherlake.operators import keyed
from voucherlake.session import job_dir
from voucherlake.sources.tables import read_input, table_path
from voucherlake.sources.topics import land_in_order, land_messages, read_message_stream
from voucherlake.streaming import jobs


def grant_vouchers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Voucher targeting from the message topic, read from the earliest offset."""
    out = job_dir(spark, "voucher_stream")
    messages = read_message_stream(spark, table_path(root, "dpi_messages"))
    jobs.voucher_stream(spark, messages, read_input(spark, root, "subscribers"),
                        read_input(spark, root, "campaigns"), read_input(spark, root, "campaign_domains"), out)
    return jobs.read_stream_vouchers(spark, out)


def grant_vouchers_fresh_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Voucher stream that sees subscriber changes as they are delivered.

    Every micro-batch re-reads the subscriber table and targets with each
    number's latest delivered row; campaigns and pairs stay as loaded when
    the stream starts.
    """
    out = job_dir(spark, "fresh_voucher_stream")
    messages = read_message_stream(spark, table_path(root, "dpi_messages"))
    jobs.voucher_stream(spark, messages, lambda: read_input(spark, root, "subscribers"),
                        read_input(spark, root, "campaigns"), read_input(spark, root, "campaign_domains"), out)
    return jobs.read_stream_vouchers(spark, out)


def dedupe_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Replays of probe records dropped by source id in a stream, restart included.

    The stream is run, then restarted from its checkpoint over the same
    input; the restart must add nothing.
    """
    out = job_dir(spark, "dedupe_stream")
    for _ in range(2):
        jobs.dedupe_event_stream(jobs.event_stream(spark, table_path(root, "dpi_events")), out)
    return spark.read.parquet(os.path.join(out, "events"))


def stream_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running voucher counts per (category, domain) from the log read as a stream."""
    out = job_dir(spark, "count_stream")
    jobs.domain_count_stream(jobs.voucher_log_stream(spark, table_path(root, "voucher_log")), out)
    return keyed.read_snapshot(spark, os.path.join(out, "counts"), jobs.PAIR, jobs.COUNT_SCHEMA)


def stream_top_domains(spark: SparkSession, root: str) -> DataFrame:
    """Live top-five domains per category, republished after every micro-batch."""
    from voucherlake.plans.gold import GOLD_SCHEMA
    out = job_dir(spark, "top_stream")
    jobs.domain_count_stream(jobs.voucher_log_stream(spark, table_path(root, "voucher_log")), out, top_k=5)
    return keyed.read_snapshot(spark, os.path.join(out, "top"), jobs.PAIR, GOLD_SCHEMA)


def stream_vouchers_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Vouchers per hour of event time, store and rule, from the probe stream."""
    out = job_dir(spark, "hourly_stream")
    jobs.vouchers_by_hour_stream(jobs.event_stream(spark, table_path(root, "dpi_events")),
                                 read_input(spark, root, "subscribers"), read_input(spark, root, "campaigns"),
                                 read_input(spark, root, "campaign_domains"), out)
    return jobs.read_hourly_counts(spark, out)


def stream_grants_per_minute(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Vouchers per minute and rule, from the messages in the order in which they were received.

    The messages are landed in ``batches`` files first, one per micro-batch.
    """
    out, landing = job_dir(spark, "minute_stream"), os.path.join(job_dir(spark, "ordered_messages"), "dpi_messages")
    land_in_order(read_input(spark, root, "dpi_messages"), landing, batches)
    jobs.grants_per_minute_stream(read_message_stream(spark, landing, files_per_trigger=1), read_input(spark, root, "subscribers"),
                                  read_input(spark, root, "campaigns"), read_input(spark, root, "campaign_domains"), out)
    return jobs.read_grants_per_minute(spark, out)


def resume_voucher_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stop and restart the voucher stream between micro-batches over the message topic.

    The messages are landed as one file per task first, so that there are
    several micro-batches however few files the table has.
    """
    files = max(6, int(spark.conf.get("spark.sql.shuffle.partitions")))
    landing = os.path.join(job_dir(spark, "landed_messages"), "dpi_messages")
    land_messages(read_input(spark, root, "dpi_messages"), landing, files)
    return resume_voucher_stream_from(spark, landing, root, files_per_trigger=-(-files // 6))


def resume_voucher_stream_from(spark: SparkSession, source: str, root: str, stops: tuple[int, ...] = (1, 3),
                               files_per_trigger: int = 1) -> DataFrame:
    """Run the voucher stream over a message folder, stopping and restarting it.

    The stream is stopped once it has completed each batch count in
    ``stops`` (possibly in the middle of the next batch) and restarted from
    its checkpoint, then drained. The vouchers logged must equal those of one
    uninterrupted run.
    """
    import time
    out = job_dir(spark, "resumed_voucher_stream")
    subs, campaigns, pairs = (read_input(spark, root, n) for n in ("subscribers", "campaigns", "campaign_domains"))
    for stop_after in stops:
        messages = read_message_stream(spark, source, files_per_trigger=files_per_trigger)
        q = jobs.voucher_stream(spark, messages, subs, campaigns, pairs, out, available_now=False)
        while q.isActive:
            progress = q.lastProgress
            if progress is not None and progress.get("batchId", -1) >= stop_after:
                break
            if progress is not None and not (q.status["isDataAvailable"] or q.status["isTriggerActive"]):
                break  # the source has fewer batches than that
            time.sleep(0.05)
        q.stop()
    messages = read_message_stream(spark, source, files_per_trigger=files_per_trigger)
    jobs.voucher_stream(spark, messages, subs, campaigns, pairs, out)
    return jobs.read_stream_vouchers(spark, out)
