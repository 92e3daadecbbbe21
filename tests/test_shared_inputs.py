"""Inputs under any address, growing logs and numbering over many partitions."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from voucherlake.functions.json import decode_events
from voucherlake.operators.ordering import dense_index
from voucherlake.plans import gold, streams
from voucherlake.sources.tables import read_input


@pytest.mark.parametrize("partitions", [8, 64])
def test_ids_are_dense_and_in_order(spark, partitions):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 40).alias("wide"))
    out = dense_index(rows, ["k"], start=10, partitions=partitions)
    n, least, most = out.agg(F.countDistinct("idx"), F.min("idx"), F.max("idx")).first()
    assert (n, least, most) == (200_000, 11, 200_010)
    ends = out.groupBy(F.floor(F.col("idx") / 1000).alias("b")).agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("b").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(ends, ends[1:]))


def test_streams_read_plain_paths_uris_and_folders(spark, small_root, tmp_path):
    counts = streams.stream_domain_counts(spark, small_root).agg(F.sum("access_count")).first()[0]
    assert counts == read_input(spark, small_root, "voucher_log").count()
    assert streams.stream_domain_counts(spark, f"file://{small_root}").agg(F.sum("access_count")).first()[0] == counts
    read_input(spark, small_root, "voucher_log").repartition(3).write.parquet(str(tmp_path / "voucher_log.parquet"))
    assert streams.stream_domain_counts(spark, str(tmp_path)).agg(F.sum("access_count")).first()[0] == counts


def test_gold_reads_show_new_vouchers(spark, small_root, tmp_path):
    target = str(tmp_path / "voucher_log.parquet")
    read_input(spark, small_root, "voucher_log").write.parquet(target)
    before = gold.gold_snapshot(spark, str(tmp_path)).agg(F.sum("access_count")).first()[0]
    shutil.copytree(target, str(tmp_path / "copy"))
    spark.read.parquet(str(tmp_path / "copy")).write.mode("append").parquet(target)
    assert os.path.isdir(target)
    assert gold.gold_snapshot(spark, str(tmp_path)).agg(F.sum("access_count")).first()[0] == 2 * before


def test_only_whole_json_objects_are_decoded(spark):
    # Made-up payloads, some broken on purpose.
    good = ['{"domain":"a"}', '\n {"domain":"a"} \n']
    bad = ['{"domain":"a"}}', '{"domain":"a"} {"domain":"b"}', "{'domain':'a'}", '{"domain":"a"', "", "[1]", "null", '"{"', None]
    rows = spark.createDataFrame([(p,) for p in good + bad], "p string").select("p", decode_events(F.col("p"), ["domain"]).alias("d")).collect()
    assert [r.d.status for r in rows] == ["ok"] * len(good) + ["corrupt"] * len(bad)
    assert {r.d.domain for r in rows[:2]} == {"a"}
