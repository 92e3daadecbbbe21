"""Jobs over a few rows made up here, with the expected results written out."""

import datetime as dt
import json

import pytest

from voucherlake import schemas as s
from voucherlake.plans import analytics, dimensions, feed, gold, targeting

DAY = dt.datetime(2026, 9, 1, 23, 30, tzinfo=dt.timezone.utc)


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, s.INPUT_SCHEMAS[name]).write.mode("append").parquet(f"{root}/{name}.parquet")


def _vouchers(*grants):
    return [(i, msisdn, "P", "01", category, domain, 1, "S1", "Male", 30, 1, at)
            for i, (msisdn, category, domain, at) in enumerate(grants)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    _write(spark, root, "campaigns", [
        (7, "S7", "a", 10.0, 100.0, "", "Fashion", 1.0, 18, 35, None),
        (2, "S2", "b", 15.0, 105.0, "", "Technology", 2.0, 20, 40, None)])
    _write(spark, root, "campaign_domains", [(1, 2, "chips.example")])
    _write(spark, root, "subscribers", [("01", 30, "Male", "x", 1, 1), ("02", 70, "Female", "x", 1, 2),
                                        ("03", None, "Male", "x", 1, 3), ("01", None, "Male", "x", 2, 4)])
    _write(spark, root, "dpi_events", [(i, DAY, m, la, lo, d, c, "P", None) for i, m, la, lo, d, c in [
        (1, "01", "10", "100", "a.example", "News"),  # near store 7
        (2, "01", "10", "100", "a.example", "News"),
        (3, "02", "50", "10", "chips.example", "News"),  # the domain of store 2
        (4, "01", "50", "10", "b.example", "Fashion"),  # the category of store 7
        (5, "01", "50", "10", "b.example", "News"),  # nothing matches
        (6, "03", "10", "100", "a.example", "Fashion"),  # no age
        (7, "99", "10,5", "100", "Đà\n\"x\"", ""),  # unknown number, unreadable latitude
        (1, "01", "10", "100", "a.example", "News")]])  # a replay
    _write(spark, root, "voucher_log", _vouchers(
        ("01", "News", "a", DAY), ("01", "News", "a", DAY), ("01", "News", "b", DAY + dt.timedelta(hours=1)),
        ("02", None, "a", DAY)))
    return root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_age_gate(spark, root):
    assert _rows(targeting.age_gate(spark, root)) == [
        (1, "01", 30), (2, "01", 30), (3, "02", 70), (4, "01", 30), (5, "01", 30)]


def test_grant_rate_by_category(spark, root):
    assert _rows(targeting.grant_rate_by_category(spark, root)) == [
        ("", 1, 0, 0.0), ("Fashion", 2, 1, 0.5), ("News", 4, 3, 0.75)]


def test_campaign_reach_by_rule(spark, root):
    assert _rows(targeting.campaign_reach_by_rule(spark, root)) == [(2, 3, 1, 1), (7, 1, 2, 1), (7, 2, 1, 1)]


def test_retried_commit_logs_each_voucher_once(spark, root):
    log = targeting.append_vouchers_idempotent(spark, root)
    assert sorted(r.event_id for r in log.collect()) == [1, 2, 3, 4]


def test_second_run_on_the_same_log_adds_only_new_events(spark, root, tmp_path):
    out, more = str(tmp_path / "out"), str(tmp_path / "more")
    want = _rows(targeting.grant_vouchers(spark, root, out))
    assert [r[0] for r in want] == [1, 2, 3, 4]
    assert _rows(targeting.grant_vouchers(spark, root, out)) == want
    for name in ("campaigns", "campaign_domains", "subscribers", "dpi_events"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{more}/{name}.parquet")
    _write(spark, more, "dpi_events", [(8, DAY, "01", "10", "100", "a.example", "News", "P", None)])
    assert [r[0] for r in _rows(targeting.grant_vouchers(spark, more, out))] == [1, 2, 3, 4, 8]
    # Unreadable coordinates are set aside whoever the subscriber is, once.
    quarantined = spark.read.parquet(f"{out}/quarantine").select("event_id", "latitude", "reason")
    assert _rows(quarantined) == [(7, "10,5", "bad_coordinate")]


def test_vouchers_per_subscriber_day(spark, root):
    assert _rows(analytics.vouchers_per_subscriber_day(spark, root)) == [
        ("01", dt.date(2026, 9, 1), 2), ("01", dt.date(2026, 9, 2), 1), ("02", dt.date(2026, 9, 1), 1)]


def test_first_stores(spark, root):
    assert [r[:3] for r in _rows(analytics.first_stores(spark, root))] == [(1, 2, "S2"), (2, 7, "S7")]


def test_gold_refresh_on_a_lasting_table(spark, root, tmp_path):
    table, later = str(tmp_path / "gold"), str(tmp_path / "later")
    want = [("News", "a", 2, 1), ("News", "b", 1, 2), (None, "a", 1, 1)]
    assert _rows(gold.refresh_top_domains(spark, root, table)) == want
    assert _rows(gold.refresh_top_domains(spark, root, table)) == want
    _write(spark, later, "voucher_log", _vouchers(("01", "News", "c", DAY)))
    assert _rows(gold.refresh_top_domains(spark, later, table, commit_id=2)) == [("News", "c", 1, 1)]


def test_published_messages_are_lines_of_text(spark, root, tmp_path):
    published = feed.publish_events(spark, root, str(tmp_path / "topic")).collect()
    lines = [r.value for r in spark.read.text(str(tmp_path / "topic")).collect()]
    assert len(lines) == 8 and sorted(lines) == sorted(r.value for r in published)
    assert [json.loads(r.value) for r in published if r.event_id == 7] == [
        {"msisdn": "99", "latitude": "10,5", "longitude": "100", "domain": "Đà\n\"x\"", "new_category": "",
         "province_name": "P", "province_id": None}]


def test_decoded_messages(spark, tmp_path):
    # Made-up payloads, some of them damaged on purpose.
    payloads = ['{"msisdn": "01", "latitude": 1.50, "domain": null, "other": 3}', '{"msisdn": "01"', "[]", "", None,
                '{"msisdn":"1"}]', '{"msisdn":"1"}] and more', '{"msisdn":NaN}', '{"msisdn":"1"},{"_mark":"1"}', '{"msisdn":"1"} x']
    rows = [(0, i, None, DAY, p) for i, p in enumerate(payloads)]
    _write(spark, str(tmp_path), "dpi_messages", [*rows, rows[0]])
    got = {r.msg_offset: (r.status, r.msisdn, r.latitude, r.domain) for r in feed.decode_messages(spark, str(tmp_path)).collect()}
    assert got == {0: ("ok", "01", "1.50", None), **{i: ("corrupt", None, None, None) for i in range(1, 10)}}


def test_guesses_for_domains_that_end_in_a_capital_sigma(spark, tmp_path):
    _write(spark, str(tmp_path), "domain_catalog", [("ΣΑΣ", "News", 1, 1)])
    _write(spark, str(tmp_path), "dpi_events", [(1, DAY, "01", "", "", "ΣΑΣ", "News", "", "")])
    assert _rows(feed.category_guess_accuracy(spark, str(tmp_path))) == [("News", 1, 1, 1.0)]


def test_bronze_table_is_replaced(spark, tmp_path):
    table = str(tmp_path / "bronze")
    for n, domain in enumerate(["old", "new"]):
        _write(spark, str(tmp_path / str(n)), "domain_catalog", [(domain, "News", 1, 1), (None, "Food", 1, 2)])
        found = dimensions.ingest_bronze_domains(spark, str(tmp_path / str(n)), table)
    assert [r.domain for r in found.collect()] == ["new"]
