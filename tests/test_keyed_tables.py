"""Keyed, versioned tables: upserts, deletes, snapshot, incremental and
as-of reads, and the insert-if-absent load."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voucherlake.operators import keyed
from voucherlake.operators.dimensions import insert_ignore
from voucherlake.operators.ranking import top_k_with_ties
from voucherlake.plans import gold
from voucherlake.plans.gold import GOLD_SCHEMA
from voucherlake.sources.tables import read_input

SCHEMA = "new_category string, domain string, access_count bigint"


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="keyed-"), name)


def _rows(df):
    return sorted(((r.new_category, r.domain, r.access_count) for r in df.collect()), key=repr)


def test_domain_keyed_commits(spark):
    path = _fresh("gold")
    c1 = spark.createDataFrame([("News", "a", 5), ("Sports", "a", 8), ("News", "b", 4)], SCHEMA)
    keyed.upsert(c1, path, ["domain"], ["access_count"], 1)
    assert _rows(keyed.read_snapshot(spark, path, ["domain"])) == sorted([("News", "b", 4), ("Sports", "a", 8)], key=repr)
    c2 = spark.createDataFrame([("News", "a", 6), ("News", "c", 7)], SCHEMA)
    keyed.upsert(c2, path, ["domain"], ["access_count"], 2)
    snap = keyed.read_snapshot(spark, path, ["domain"])
    assert _rows(snap) == sorted([("News", "a", 6), ("News", "b", 4), ("News", "c", 7)], key=repr)
    inc = keyed.read_incremental(spark, path, ["domain"], 1)
    assert _rows(inc) == sorted([("News", "a", 6), ("News", "c", 7)], key=repr)
    assert _rows(keyed.read_as_of(spark, path, ["domain"], 1)) == sorted([("News", "b", 4), ("Sports", "a", 8)], key=repr)
    hist = keyed.commit_history(spark, path).collect()
    assert keyed.incremental_cursor(hist) == 1


def test_delete_missing_and_retry(spark):
    path = _fresh("gold")
    keyed.upsert(spark.createDataFrame([("News", "a", 5), ("News", "b", 4)], SCHEMA), path,
                 ["new_category", "domain"], ["access_count"], 1)
    second = spark.createDataFrame([("News", "a", 6), (None, None, 1)], SCHEMA)
    for _ in range(2):
        keyed.upsert(second, path, ["new_category", "domain"], ["access_count"], 2, delete_missing=True)
    assert _rows(keyed.read_snapshot(spark, path, ["new_category", "domain"])) == sorted([(None, None, 1), ("News", "a", 6)], key=repr)
    assert keyed.read_log(spark, path).filter(F.col("commit_id") == 2).count() == 3


def test_incremental_read_prunes_partitions(spark):
    path = _fresh("gold")
    for i in range(1, 4):
        keyed.upsert(spark.createDataFrame([("News", f"d{i}", i)], SCHEMA), path, ["domain"], ["access_count"], i)
    plan = keyed.read_incremental(spark, path, ["domain"], 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "commit_id" in plan


def test_single_commit_has_no_cursor(spark):
    path = _fresh("gold")
    keyed.upsert(spark.createDataFrame([("News", "a", 1)], SCHEMA), path, ["domain"], ["access_count"], 1)
    with pytest.raises(ValueError):
        keyed.incremental_cursor(keyed.commit_history(spark, path).collect())


def test_ties_at_the_cut(spark):
    counts = spark.createDataFrame([("C", f"d{i}", n) for i, n in enumerate([9, 7, 7, 5, 3, 3, 1])], SCHEMA)
    top = top_k_with_ties(counts, 5).collect()
    assert sorted(r["rank"] for r in top) == [1, 2, 2, 4, 5, 5]


def test_insert_if_absent(spark):
    stored = spark.createDataFrame([("01", 30)], "msisdn string, age int")
    incoming = spark.createDataFrame([("01", 31), ("02", 40)], "msisdn string, age int")
    new = insert_ignore(stored, incoming, "msisdn")
    assert sorted(tuple(r) for r in new.collect()) == [("02", 40)]
    again = insert_ignore(stored.unionByName(new), incoming, "msisdn")
    assert again.count() == 0


def _damage(folder, keep_footer=False):
    """Spoil the data of a folder's files; with their footers kept, only their statistics can be read."""
    for file in folder.glob("*.parquet"):
        data = file.read_bytes()
        (file.parent / f".{file.name}.crc").unlink()
        footer = int.from_bytes(data[-8:-4], "little") + 8
        file.write_bytes(b"PAR1" + b"\xff" * (len(data) - footer - 4) + data[-footer:] if keep_footer else b"spoilt")


def test_reads_start_from_the_latest_snapshot(spark, tmp_path):
    path, keys = str(tmp_path / "t"), ["new_category", "domain"]
    rows = lambda n: spark.createDataFrame([("News", "a", n), ("News", f"d{n % 4}", n), (None, None, n)], SCHEMA)
    for n in range(1, 13):
        keyed.upsert(rows(n), path, keys, ["access_count"], n, delete_missing=n == 7, snapshot_every=5)
    assert keyed.snapshot_commits(spark, path) == [5, 10]
    # Deleted by commit 7 and written again since, or not.
    after = {n: _rows(keyed.read_as_of(spark, path, keys, n)) for n in (6, 9, 11, 12)}
    assert after[12] == sorted([(None, None, 12), ("News", "a", 12), *[("News", f"d{n % 4}", n) for n in (9, 10, 11, 12)]], key=repr)
    assert after[9] == sorted([(None, None, 9), ("News", "a", 9), *[("News", f"d{n % 4}", n) for n in (7, 8, 9)]], key=repr)
    keyed.upsert(spark.createDataFrame([("News", "late", 1)], SCHEMA), path, keys, ["access_count"], 9)  # an earlier commit is replaced
    assert ("News", "late", 1) in _rows(keyed.read_snapshot(spark, path, keys))
    for n in range(1, 11):
        _damage(tmp_path / "t" / f"commit_id={n}")
    # Without a declared schema Spark would take it from the first file.
    declared = spark.createDataFrame([], SCHEMA).schema
    assert len(_rows(keyed.read_as_of(spark, path, keys, 11, declared))) == 6


def test_new_ids_are_appended_without_reading_old_ones(spark, tmp_path):
    from voucherlake.operators.voucher_log import append_once, read_voucher_log
    path = str(tmp_path / "log")
    events = lambda a, b: spark.range(a, b).withColumnRenamed("id", "event_id")
    append_once(events(0, 1000), path, 0, within=(0, 999))
    _damage(tmp_path / "log" / "commit_no=0", keep_footer=True)
    append_once(events(1000, 1010), path, 1, within=(1000, 1009))
    append_once(events(1005, 1015), path, 2, within=(1005, 1014))
    found = read_voucher_log(spark, path, events(0, 1).schema).filter("commit_no > 0").collect()
    assert sorted(r.event_id for r in found) == list(range(1000, 1015))
    with pytest.raises(Exception):
        append_once(events(5, 6), path, 3, within=(5, 5))


def test_daily_history_in_one_job_equals_day_by_day_commits(spark, odd_root, tmp_path):
    daily = str(tmp_path / "daily")
    gold.replay_daily_refresh(spark, read_input(spark, odd_root, "voucher_log"), daily)
    at_once = keyed.read_log(spark, gold.daily_gold_table(spark, odd_root), GOLD_SCHEMA)
    assert _rows(at_once) == _rows(keyed.read_log(spark, daily, GOLD_SCHEMA))
    assert _rows(gold.gold_snapshot(spark, odd_root, table=daily)) == _rows(gold.gold_snapshot(spark, odd_root))
