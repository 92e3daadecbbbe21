"""Structured Streaming jobs.

Every stream writes through ``foreachBatch`` into a table partitioned by
micro-batch id with dynamic partition overwrite, so a batch that is re-run
after a failure or restart replaces exactly what it wrote before; together
with the checkpointed source offsets and state this gives exactly-once
results. Per-batch targeting reuses the batch operators unchanged, so a
stream and a batch run over the same rows give the same vouchers.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlake.functions.json import decode_events
from voucherlake.operators import keyed, ranking
from voucherlake.operators import targeting as tg
from voucherlake.operators.lookup_targeting import campaign_lookups, granted_rules
from voucherlake.operators.voucher_log import append_once
from voucherlake.schemas import DPI_EVENTS, EVENT_FIELDS, VOUCHER_LOG
from voucherlake.sources.tables import stream_input

MESSAGE_KEY = ["topic_partition", "msg_offset"]
SNAPSHOT_EVERY = 10  # micro-batches between full snapshots of the tables that streams keep
PAIR = ["new_category", "domain"]
COUNT_SCHEMA = T.StructType([T.StructField("new_category", T.StringType()),
                             T.StructField("domain", T.StringType()),
                             T.StructField("access_count", T.LongType())])


def _run(writer, checkpoint: str, available_now: bool = True):
    """Start a stream with its checkpoint; with ``available_now`` drain and wait."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()


def _write_batch(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    (df.withColumn(column, F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


# --------------------------------------------------------------------------- vouchers

def decoded_message_stream(messages: DataFrame) -> DataFrame:
    """Decode a message stream and drop re-delivered messages by position.

    The de-duplication state is kept in the checkpoint, so a message seen in
    an earlier micro-batch, or before a restart, is never processed again.
    """
    distinct = messages.dropDuplicates(MESSAGE_KEY)
    return distinct.select(*MESSAGE_KEY, "received_at", decode_events(F.col("payload")).alias("_m")).select(
        *MESSAGE_KEY, "received_at", "_m.status", *[f"_m.{f}" for f in EVENT_FIELDS])


class VoucherBatch:
    """Targets one micro-batch of decoded messages and logs the result.

    ``subscribers`` is either a DataFrame, read once when the stream starts
    and matched by each number's first delivered row, or a callable
    returning a fresh DataFrame for each batch, matched by the latest
    delivered row, so subscriber changes reach the running stream.
    Campaigns and pairs are fixed at start.
    """

    def __init__(self, subscribers: DataFrame | Callable[[], DataFrame], campaigns: DataFrame,
                 pairs: DataFrame, vouchers_path: str, quarantine_path: str, divisor: float = 100.0):
        self.subscribers = subscribers
        self.slots = tg.campaign_slots(campaigns).cache()
        self.pairs = pairs.cache()
        self.vouchers_path = vouchers_path
        self.quarantine_path = quarantine_path
        self.divisor = divisor
        self.grid = tg.grid_for_radii(tg.max_radius_km(self.slots, divisor))
        # Subscribers that change may have other ages in each batch, which the tables depend on.
        self.tables = None if callable(subscribers) else tg.campaign_tables(
            self.slots, self.pairs, tg.subscriber_age_range(subscribers), self.grid, divisor, reused=True)

    def _subs(self) -> DataFrame:
        return self.subscribers() if callable(self.subscribers) else self.subscribers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            subs = self._subs()
            good = batch.filter(F.col("status") == "ok")
            result = tg.assign_vouchers(good, subs, self.slots, self.pairs, divisor=self.divisor,
                                        key=MESSAGE_KEY, grid=self.grid,
                                        latest_subscribers=callable(self.subscribers), tables=self.tables)
            # The stream's state has removed repeated messages, so the log is not searched for them.
            append_once(result.vouchers, self.vouchers_path, batch_id, MESSAGE_KEY, repeats=False)
            corrupt = batch.filter(F.col("status") != "ok").select(
                *MESSAGE_KEY, F.lit("corrupt_message").alias("reason"))
            rejected = result.rejected.select(*MESSAGE_KEY, "reject_reason").withColumnRenamed("reject_reason", "reason")
            _write_batch(corrupt.unionByName(rejected), self.quarantine_path, batch_id)
            result.release()
        finally:
            batch.unpersist()


def voucher_stream(spark: SparkSession, messages: DataFrame, subscribers, campaigns: DataFrame,
                   pairs: DataFrame, out_dir: str, available_now: bool = True, divisor: float = 100.0):
    """Continuous voucher targeting from a message stream.

    Decodes and de-duplicates messages, targets each micro-batch with the
    batch rules and appends vouchers to ``out_dir/vouchers`` (one commit per
    micro-batch); undecodable and rejected messages go to
    ``out_dir/quarantine``. Progress lives in ``out_dir/checkpoint``.
    """
    sink = VoucherBatch(subscribers, campaigns, pairs, os.path.join(out_dir, "vouchers"),
                        os.path.join(out_dir, "quarantine"), divisor)
    writer = decoded_message_stream(messages).writeStream.foreachBatch(sink)
    try:
        return _run(writer, os.path.join(out_dir, "checkpoint"), available_now)
    finally:
        # A stream that goes on needs its campaign tables until its caller stops it.
        if available_now and sink.tables is not None:
            sink.tables.release()


def read_stream_vouchers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The vouchers a voucher stream has logged, one row per message."""
    return spark.read.parquet(os.path.join(out_dir, "vouchers")).select(
        *MESSAGE_KEY, "msisdn", "province_name", "province_id", "new_category", "domain", "store_id",
        "store_name", "gender", "age", "type_ad")


# --------------------------------------------------------------------------- events

def event_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Probe records from files, read as a stream with the declared schema."""
    return stream_input(spark, source, DPI_EVENTS, files_per_trigger)


def dedupe_event_stream(events: DataFrame, out_dir: str, available_now: bool = True):
    """Drop replayed probe records by source id, across micro-batches and restarts."""
    distinct = events.dropDuplicates(["event_id"])
    writer = (distinct.writeStream.format("parquet").option("path", os.path.join(out_dir, "events"))
              .outputMode("append"))
    return _run(writer, os.path.join(out_dir, "checkpoint"), available_now)


class HourlyVoucherCounts:
    """Per micro-batch: target the new events and add their vouchers to the
    hourly counts table (window start, store, rule).

    The counts of a batch are added to the table as of the commits before
    it and written as that batch's commit, so a re-run batch yields the same
    table. Late events simply update older hours.
    """

    KEYS = ["window_start", "store_id", "type_ad"]
    SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("store_id", T.LongType()),
                           T.StructField("type_ad", T.IntegerType()),
                           T.StructField("vouchers", T.LongType())])

    def __init__(self, subscribers: DataFrame, campaigns: DataFrame, pairs: DataFrame, path: str):
        self.subs = subscribers
        self.slots = tg.campaign_slots(campaigns).cache()
        self.pairs = pairs.cache()
        self.path = path
        self.age_range = tg.subscriber_age_range(subscribers)
        self.grid = tg.grid_for_radii(tg.max_radius_km(self.slots, 100.0))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Both are read more than once; unstored, each read would run the stateful plan again.
        batch = batch.persist()
        result = tg.assign_vouchers(batch, self.subs, self.slots, self.pairs, age_range=self.age_range,
                                    grid=self.grid)
        granted = result.events.filter(F.col("type_ad").isNotNull() & F.col("event_time").isNotNull())
        new = (granted.groupBy(F.window("event_time", "1 hour").start.alias("window_start"),
                               "store_id", "type_ad")
               .agg(F.count(F.lit(1)).alias("vouchers"))).persist()
        try:
            counts = new
            if keyed.table_exists(spark, self.path):
                stored = keyed.read_snapshot(spark, self.path, self.KEYS, self.SCHEMA, as_of=batch_id - 1)
                touched = stored.join(new.select(*self.KEYS), self.KEYS, "left_semi")
                counts = touched.unionByName(new).groupBy(*self.KEYS).agg(F.sum("vouchers").alias("vouchers"))
            keyed.upsert(counts, self.path, self.KEYS, ["vouchers"], batch_id, schema=self.SCHEMA, snapshot_every=SNAPSHOT_EVERY)
            result.release()
        finally:
            new.unpersist()
            batch.unpersist()


def vouchers_by_hour_stream(events: DataFrame, subscribers: DataFrame, campaigns: DataFrame, pairs: DataFrame,
                            out_dir: str, available_now: bool = True):
    """Streaming hourly voucher counts per store and rule, late events included."""
    sink = HourlyVoucherCounts(subscribers, campaigns, pairs, os.path.join(out_dir, "hourly"))
    writer = events.dropDuplicates(["event_id"]).writeStream.foreachBatch(sink)
    return _run(writer, os.path.join(out_dir, "checkpoint"), available_now)


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return keyed.read_snapshot(spark, os.path.join(out_dir, "hourly"), HourlyVoucherCounts.KEYS,
                               HourlyVoucherCounts.SCHEMA)


# --------------------------------------------------------------------------- grants per minute

MINUTE_KEYS = ["window_start", "type_ad"]
MINUTE_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("type_ad", T.IntegerType()),
                              T.StructField("vouchers", T.LongType())])


def grants_per_minute_stream(messages: DataFrame, subscribers: DataFrame, campaigns: DataFrame, pairs: DataFrame,
                             out_dir: str, watermark: str = "10 minutes", available_now: bool = True):
    """Vouchers granted per minute of arrival and rule, published after every micro-batch.

    Positions of messages and counts of minutes stay in the stream's state
    until the watermark has passed them, so the state does not grow with the
    stream. A message delivered again counts once, and one that arrives behind
    the watermark no more. Campaigns and subscribers are read when the stream
    starts; each number's first row counts. A batch that is run again publishes
    the same counts under the same commit.
    """
    lookups = campaign_lookups(campaigns, pairs, tg.subscriber_age_range(subscribers))
    first = tg.first_subscriber_rows(subscribers).select("msisdn", "age").checkpoint()
    new = messages.withWatermark("received_at", watermark).dropDuplicates([*MESSAGE_KEY, "received_at"])
    decoded = new.select("received_at", decode_events(F.col("payload")).alias("_m")).filter("_m.status = 'ok'")
    granted = granted_rules(decoded.select("received_at", *[f"_m.{f}" for f in EVENT_FIELDS]), first, lookups)
    counts = granted.groupBy(F.window("received_at", "1 minute").alias("w"), "type_ad").agg(F.count(F.lit(1)).alias("vouchers"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(batch.select(F.col("w.start").alias("window_start"), "type_ad", "vouchers"), os.path.join(out_dir, "minutes"),
                     MINUTE_KEYS, ["vouchers"], batch_id, schema=MINUTE_SCHEMA, snapshot_every=SNAPSHOT_EVERY)

    return _run(counts.writeStream.outputMode("update").foreachBatch(publish), os.path.join(out_dir, "checkpoint"), available_now)


def read_grants_per_minute(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every minute and rule with vouchers."""
    return keyed.read_snapshot(spark, os.path.join(out_dir, "minutes"), MINUTE_KEYS, MINUTE_SCHEMA)


# --------------------------------------------------------------------------- voucher log

def voucher_log_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The voucher log read as a stream."""
    return stream_input(spark, source, VOUCHER_LOG, files_per_trigger)


class CountsSink:
    """Upserts the changed running counts of each micro-batch into a keyed
    table; optionally republishes the top ``k`` per category after each batch."""

    def __init__(self, counts_path: str, top_path: str | None = None, k: int = 5):
        self.counts_path = counts_path
        self.top_path = top_path
        self.k = k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed.upsert(batch.select(*PAIR, F.col("count").cast("long").alias("access_count")),
                     self.counts_path, PAIR, ["access_count"], batch_id, schema=COUNT_SCHEMA, snapshot_every=SNAPSHOT_EVERY)
        if self.top_path:
            from voucherlake.plans.gold import GOLD_SCHEMA
            current = keyed.read_snapshot(spark, self.counts_path, PAIR, COUNT_SCHEMA)
            top = ranking.top_k_with_ties(current, self.k).select("new_category", "domain", "access_count", "rank")
            keyed.upsert(top, self.top_path, PAIR, ["access_count"], batch_id, delete_missing=True,
                         schema=GOLD_SCHEMA, snapshot_every=SNAPSHOT_EVERY)


def domain_count_stream(log_stream: DataFrame, out_dir: str, top_k: int | None = None,
                        available_now: bool = True):
    """Running voucher counts per (category, domain); optionally a live top ``k``.

    The aggregation state is kept in the checkpoint; each micro-batch emits
    only the pairs it changed (update mode), which are upserted.
    """
    counts = log_stream.groupBy(*PAIR).count()
    sink = CountsSink(os.path.join(out_dir, "counts"),
                      os.path.join(out_dir, "top") if top_k else None, top_k or 5)
    writer = counts.writeStream.outputMode("update").foreachBatch(sink)
    return _run(writer, os.path.join(out_dir, "checkpoint"), available_now)
