"""Streams give the batch result and survive restarts without repeats."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from voucherlake.operators import targeting as tg
from voucherlake.plans import analytics, feed, streams
from voucherlake.sources.tables import read_input, table_path
from voucherlake.sources.topics import land_in_order, land_messages, read_message_stream
from voucherlake.streaming import jobs

from conftest import norm_rows


def _batch_vouchers(spark, root):
    decoded = feed.decode_message_rows(read_input(spark, root, "dpi_messages")).filter(F.col("status") == "ok")
    result = tg.assign_vouchers(decoded, read_input(spark, root, "subscribers"),
                                tg.campaign_slots(read_input(spark, root, "campaigns")),
                                read_input(spark, root, "campaign_domains"), key=jobs.MESSAGE_KEY)
    return result.vouchers


def test_message_stream_equals_batch(spark, odd_root):
    got = norm_rows(streams.grant_vouchers_stream(spark, odd_root).collect())
    want = norm_rows(_batch_vouchers(spark, odd_root).collect())
    assert got == want and len(want) > 0


def test_restarted_stream_equals_one_run(spark, odd_root):
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "messages")
    land_messages(read_input(spark, odd_root, "dpi_messages"), landing, files=5)
    got = streams.resume_voucher_stream_from(spark, landing, odd_root, stops=(0, 2))
    rows = got.collect()
    assert len(rows) == len({(r.topic_partition, r.msg_offset) for r in rows})
    assert norm_rows(rows) == norm_rows(_batch_vouchers(spark, odd_root).collect())


def test_dedupe_stream_keeps_one_row_per_id(spark, odd_root):
    out = streams.dedupe_event_stream(spark, odd_root)
    ids = [r.event_id for r in out.select("event_id").collect()]
    assert len(ids) == len(set(ids)) == read_input(spark, odd_root, "dpi_events").select("event_id").distinct().count()


def test_running_counts_equal_batch(spark, odd_root):
    got = norm_rows(streams.stream_domain_counts(spark, odd_root).collect())
    assert got == norm_rows(analytics.domain_access_counts(spark, odd_root).collect())
    top = norm_rows(streams.stream_top_domains(spark, odd_root).collect())
    assert top == norm_rows(analytics.top_domains_by_category(spark, odd_root).collect())


def test_hourly_stream_equals_batch_counts(spark, small_root):
    got = norm_rows(streams.stream_vouchers_by_hour(spark, small_root).collect())
    events, subs, campaigns, pairs = (read_input(spark, small_root, n) for n in
                                      ("dpi_events", "subscribers", "campaigns", "campaign_domains"))
    scored = tg.assign_vouchers(events, subs, tg.campaign_slots(campaigns), pairs).events
    want = (scored.filter(F.col("type_ad").isNotNull() & F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "store_id", "type_ad")
            .agg(F.count(F.lit(1)).alias("vouchers")))
    assert got == norm_rows(want.collect())


def _minute_counts(spark, root):
    decoded = feed.decode_message_rows(read_input(spark, root, "dpi_messages")).filter(F.col("status") == "ok")
    times = decoded.select(*jobs.MESSAGE_KEY, "received_at")
    return norm_rows(_batch_vouchers(spark, root).join(times, jobs.MESSAGE_KEY).groupBy(
        F.date_trunc("minute", "received_at").alias("window_start"), "type_ad").agg(F.count(F.lit(1)).alias("vouchers")).collect())


def test_lookup_targeting_equals_the_batch_rules(spark, small_root, odd_root):
    from voucherlake.operators.lookup_targeting import campaign_lookups, granted_rules
    for root in (small_root, odd_root):
        events, subs, campaigns, pairs = (read_input(spark, root, n) for n in ("dpi_events", "subscribers", "campaigns", "campaign_domains"))
        lookups = campaign_lookups(campaigns, pairs, tg.subscriber_age_range(subs))
        got = granted_rules(events.distinct(), tg.first_subscriber_rows(subs), lookups).select("event_id", "store_id", "type_ad")
        want = tg.assign_vouchers(events, subs, tg.campaign_slots(campaigns), pairs).vouchers.select("event_id", "store_id", "type_ad")
        assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_minute_counts_equal_batch_after_restarts(spark, odd_root, tmp_path):
    landing, out = str(tmp_path / "messages"), str(tmp_path / "out")
    messages = read_input(spark, odd_root, "dpi_messages")
    land_in_order(messages, landing, 5)
    tables = [read_input(spark, odd_root, n) for n in ("subscribers", "campaigns", "campaign_domains")]
    states = []
    for stop_after in (1, None):
        stream = read_message_stream(spark, landing, files_per_trigger=1)
        query = jobs.grants_per_minute_stream(stream, *tables, out, available_now=stop_after is None)
        while stop_after is not None and (query.lastProgress or {"batchId": -1})["batchId"] < stop_after:
            assert query.isActive, query.exception()
            time.sleep(.05)
        query.stop()
        states += [p["stateOperators"] for p in query.recentProgress if p["stateOperators"]]
    assert norm_rows(jobs.read_grants_per_minute(spark, out).collect()) == _minute_counts(spark, odd_root)
    # Minutes and positions behind the watermark have left the state.
    for operator in range(2):
        assert sum(s[operator]["numRowsRemoved"] for s in states) > 0
        assert states[-1][operator]["numRowsTotal"] < sum(s[operator]["numRowsUpdated"] for s in states)


def test_minute_job_equals_batch(spark, small_root):
    assert norm_rows(streams.stream_grants_per_minute(spark, small_root).collect()) == _minute_counts(spark, small_root)


def test_fresh_subscriber_stream_uses_latest_rows(spark, odd_root):
    got = norm_rows(streams.grant_vouchers_fresh_subscribers(spark, odd_root).collect())
    decoded = feed.decode_message_rows(read_input(spark, odd_root, "dpi_messages")).filter(F.col("status") == "ok")
    want = tg.assign_vouchers(decoded, read_input(spark, odd_root, "subscribers"),
                              tg.campaign_slots(read_input(spark, odd_root, "campaigns")),
                              read_input(spark, odd_root, "campaign_domains"), key=jobs.MESSAGE_KEY,
                              latest_subscribers=True).vouchers
    assert got == norm_rows(want.collect())


def test_voucher_batches_leave_no_checkpoints(spark, odd_root):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    stored = lambda: {name for name in os.listdir(root) if name.startswith("rdd-")}
    before = stored()
    streams.grant_vouchers_stream(spark, odd_root).count()
    streams.stream_vouchers_by_hour(spark, odd_root).count()
    assert stored() == before
