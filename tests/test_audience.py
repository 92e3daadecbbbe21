"""Audience jobs and the nightly batch, against reference SQL and brute force over rows made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from voucherlake import schemas as s
from voucherlake.plans import audience, nightly
from voucherlake.plans import audience_sql as sql
from voucherlake.sources.tables import read_input

from conftest import duck, norm_rows

T0 = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("job,statement", [(audience.impossible_moves, sql.IMPOSSIBLE_MOVES_SQL),
                                           (audience.suggest_target_domains, sql.SUGGESTED_DOMAINS_SQL),
                                           (nightly.nightly_voucher_run, sql.LEADERS_BEFORE_AND_AFTER_SQL)])
def test_job_matches_sql(spark, request, which, job, statement):
    root = request.getfixturevalue(which)
    got = norm_rows(job(spark, root).collect())
    assert got == norm_rows(duck(root).execute(statement).fetchall()) and got


def test_busy_numbers_are_not_paired_with_every_domain(spark, small_root, tmp_path):
    """Six made-up numbers take and visit most; suggestions still count them all."""
    con = duck(small_root)
    for table, key in (("dpi_events", "event_id"), ("voucher_log", "id")):
        con.execute(f"COPY (SELECT * REPLACE (CASE WHEN {key} % 10 < 6 THEN '098800000' || ({key} // 10 % 6) ELSE msisdn END AS msisdn) "
                    f"FROM {table}) TO '{tmp_path}/{table}.parquet'")
    for table in ("dpi_messages", "subscribers", "domain_catalog", "campaigns", "campaign_domains"):
        con.execute(f"COPY (SELECT * FROM {table}) TO '{tmp_path}/{table}.parquet'")
    got = norm_rows(audience.suggest_target_domains(spark, str(tmp_path)).collect())
    assert got == norm_rows(duck(str(tmp_path)).execute(sql.SUGGESTED_DOMAINS_SQL).fetchall()) and got

    takers = spark.createDataFrame([(i, "busy", "a") for i in range(30)] + [(1, "calm", "a")], "store_id long, msisdn string, category string")
    visits = spark.createDataFrame([("busy", "a", f"d{i}") for i in range(40)] + [("calm", "a", "d1")], "msisdn string, category string, domain string")
    assert audience._busiest(takers, visits, 1) == ["busy"]


def test_busy_numbers_are_cut_without_losing_moves(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["busy", "busy", "busy", f"n{i % 9}"]), T0 + dt.timedelta(seconds=rnd.choice([0, 1, 599, 600, 1800]) * rnd.randrange(9)),
             rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(300)]
    positions = spark.createDataFrame([*rows, *rows[:20]], "event_id long, msisdn string, event_time timestamp, latitude double, longitude double")
    pairs = lambda hot: sorted([(r.event_id, r.previous and r.previous.event_id) for r in audience.consecutive_positions(positions, hot).collect()], key=repr)
    whole = pairs([])
    assert pairs(["busy"]) == whole and len(whole) == 320


def _greedy(reached, most):
    chosen, seen = [], set()
    while len(chosen) < most:
        store = min(reached, key=lambda x: (-len(reached[x] - seen), x), default=None)
        if store is None or not reached[store] - seen:
            break
        new = reached[store] - seen
        seen |= new
        chosen.append((len(chosen) + 1, store, len(reached[store]), len(new), len(seen)))
    return chosen


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_renewals_equal_a_greedy_choice(spark, request, which):
    root = request.getfixturevalue(which)
    reached = {r[0]: set() for r in read_input(spark, root, "campaigns").select("store_id").collect()}
    for store, number in read_input(spark, root, "voucher_log").select("store_id", "msisdn").collect():
        if store in reached and number is not None:
            reached[store].add(number)
    got = [tuple(r) for r in audience.campaigns_to_renew(spark, root).orderBy("position").collect()]
    assert got == _greedy(reached, 20) and got


def test_renewals_end_when_nobody_is_added(spark, tmp_path):
    spark.createDataFrame([(i,) for i in (1, 2, 3)], "store_id long").write.parquet(f"{tmp_path}/campaigns.parquet")
    rows = [(2, "a"), (2, "b"), (1, "a"), (1, "b"), (3, None), (9, "z"), (1, "a")]
    log = spark.createDataFrame(rows, "store_id long, msisdn string")
    log.write.parquet(f"{tmp_path}/voucher_log.parquet")
    assert [tuple(r) for r in audience.campaigns_to_renew(spark, str(tmp_path)).collect()] == [(1, 1, 2, 2, 2)]


def _loss(profiles, segment_of):
    groups = {}
    for profile, n in profiles:
        groups.setdefault(segment_of(profile), []).append((profile, n))
    total = 0.0
    for members in groups.values():
        size = sum(n for _, n in members)
        centre = [sum(p[i] * n for p, n in members) / size for i in range(len(members[0][0]))]
        total += sum(n * sum((a - b) ** 2 for a, b in zip(p, centre)) for p, n in members)
    return total, len(groups)


def test_segments_follow_the_profiles(spark):
    rnd = random.Random(8)
    corners = [tuple(float(x) for x in c) for c in ([1, 0, 0], [0, 1, 0], [0, 0, 1], [.5, .5, 0])]
    profiles = {}
    for corner in corners:  # four tight groups, one of them much smaller
        for _ in range(12 if corner != corners[3] else 2):
            profiles[tuple(x + rnd.uniform(-.02, .02) for x in corner)] = rnd.randrange(1, 50)
    rows = [(list(p), n) for p, n in profiles.items()]
    table = spark.createDataFrame(rows, "profile array<double>, n long")

    def assigned(k):
        centres = audience.find_centres(table, k)
        near = audience.nearest_centre(F.col("profile"), centres)["segment"]
        found = {tuple(r[0]): r[1] for r in table.select("profile", near).collect()}
        return _loss(rows, lambda p: found[tuple(p)])

    loss, used = assigned(4)
    best, _ = _loss(rows, lambda p: min(range(4), key=lambda i: sum((a - b) ** 2 for a, b in zip(p, corners[i]))))
    assert used == 4 and loss <= best * 1.1
    alone, used = assigned(len(rows))
    assert alone < 1e-20 and used == len(rows) and assigned(len(rows) - 1)[1] == len(rows) - 1


def test_segments_of_the_tables(spark, small_root, tmp_path):
    placed = audience.audience_segments(spark, small_root, out_dir=str(tmp_path)).collect()
    numbers = [r.msisdn for r in placed]
    assert len(set(numbers)) == len(numbers) and {r.segment for r in placed} == set(range(1, 9))
    summary = spark.read.parquet(f"{tmp_path}/summary").collect()
    assert sum(r.members for r in summary) == len(placed) and all(abs(sum(r.mean_shares.values()) - 1) < 1e-9 for r in summary)
    assert spark.read.parquet(f"{tmp_path}/centres").select("segment").distinct().count() == 8


def test_nightly_run_can_be_repeated(spark, small_root, tmp_path):
    out = str(tmp_path / "lake")
    read = lambda name, *columns: sorted(map(tuple, spark.read.parquet(f"{out}/{name}").select(*columns).collect()), key=repr)
    first = norm_rows(nightly.nightly_voucher_run(spark, small_root, out).collect())
    logged, bad = read("voucher_log", "id", "event_id"), read("quarantine", "event_id")
    delivered = {r[0] for r in read_input(spark, small_root, "voucher_log").select("id").collect()}
    assert logged and len({i for i, _ in logged} - delivered) == len({e for _, e in logged}) == len(logged)
    for night in (1, 2):  # the same night again, then a night that brings no new events
        assert norm_rows(nightly.nightly_voucher_run(spark, small_root, out, night).collect()) == first
        assert read("voucher_log", "id", "event_id") == logged and read("quarantine", "event_id") == bad
