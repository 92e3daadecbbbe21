"""Golden cases of the first-match rules, on rows built here.

Three stores, five known subscribers and twelve events exercise every rule
of the cascade: rule order within a store, store order across rules, the
domain rule ignoring the age band, null ages, unknown numbers, case-
sensitive domains, the km/100 unit and campaign shadowing.
"""

import pytest
from pyspark.sql import functions as F

from conftest import norm_rows
from voucherlake.operators import targeting as tg
from voucherlake.plans.targeting import append_vouchers_idempotent
from voucherlake.schemas import CAMPAIGN_DOMAINS, CAMPAIGNS, DPI_EVENTS, SUBSCRIBERS
from voucherlake.sources.tables import read_input
from voucherlake.streaming.jobs import VoucherBatch


@pytest.fixture(scope="module")
def inputs(spark):
    campaigns = spark.createDataFrame([
        (1, "S1", "a", 10.0, 100.0, "", "Fashion", 1.0, 18, 35, None),
        (2, "S2", "b", 15.0, 105.0, "", "Technology", 2.0, 20, 40, None),
        (3, "S3", "c", 20.0, 110.0, "", "Fashion", 1.0, 25, 60, None),
    ], CAMPAIGNS)
    pairs = spark.createDataFrame([(1, 1, "shoes.example"), (2, 2, "chips.example")], CAMPAIGN_DOMAINS)
    subs = spark.createDataFrame([
        ("01", 30, "Male", "x", 1, 1), ("02", 70, "Female", "x", 1, 2), ("03", None, "Male", "x", 1, 3),
        ("04", 35, "Female", "x", 1, 4), ("05", 36, "Male", "x", 1, 5),
        # A later delivery of 01 with another age must not win.
        ("01", 99, "Male", "x", 2, 6),
    ], SUBSCRIBERS)
    rows = [
        (1, "01", "10", "100", "shoes.example", "Fashion"),
        (2, "01", "12.5", "102.5", "shoes.example", "Fashion"),
        (3, "01", "15", "105", "other.example", "Fashion"),
        (4, "02", "15", "105", "chips.example", "News"),
        (5, "02", "15", "105", "other.example", "Technology"),
        (6, "03", "10", "100", "shoes.example", "Fashion"),
        (7, "99", "10", "100", "shoes.example", "Fashion"),
        (8, "01", "10.5", "100", "other.example", "News"),
        (9, "04", "12.5", "102.5", "", "Fashion"),
        (10, "05", "12.5", "102.5", "other.example", "Fashion"),
        (11, "01", "12.5", "102.5", "SHOES.example", "News"),
        (12, "01", "", "100", "shoes.example", "Fashion"),
        # A replayed copy of event 3 counts once.
        (3, "01", "15", "105", "other.example", "Fashion"),
    ]
    events = spark.createDataFrame([(i, None, m, la, lo, d, c, "P", "01") for i, m, la, lo, d, c in rows], DPI_EVENTS)
    return events, subs, campaigns, pairs


def _grants(result):
    return {r.event_id: (r.store_id, r.type_ad) for r in result.vouchers.collect()}


EXPECTED_DEFAULT = {1: (1, 1), 2: (1, 3), 3: (1, 2), 4: (2, 3), 8: (1, 1), 9: (1, 2), 10: (3, 2)}
EXPECTED_TRUE_KM = {1: (1, 1), 2: (1, 3), 3: (1, 2), 4: (2, 3), 9: (1, 2), 10: (3, 2)}
EXPECTED_SHADOWED = {1: (3, 2), 2: (3, 2), 3: (3, 2), 4: (2, 3), 9: (3, 2), 10: (3, 2)}


def test_default_rules(inputs):
    events, subs, campaigns, pairs = inputs
    result = tg.assign_vouchers(events, subs, tg.campaign_slots(campaigns), pairs)
    assert _grants(result) == EXPECTED_DEFAULT
    assert {r.event_id for r in result.rejected.collect()} == {12}


def test_true_kilometres(inputs):
    events, subs, campaigns, pairs = inputs
    result = tg.assign_vouchers(events, subs, tg.campaign_slots(campaigns), pairs, divisor=1.0)
    assert _grants(result) == EXPECTED_TRUE_KM


def test_shadowed_campaigns(inputs):
    events, subs, campaigns, pairs = inputs
    mapping = {r.slot: r.effective_store_id for r in tg.resolve_shadowed_campaigns(campaigns).collect()}
    assert mapping == {1: 3, 2: 2, 3: 3}
    result = tg.assign_vouchers(events, subs, tg.shadowed_slots(campaigns), pairs)
    assert _grants(result) == EXPECTED_SHADOWED


def test_outcomes_cover_every_event(inputs):
    events, subs, campaigns, pairs = inputs
    result = tg.assign_vouchers(events, subs, tg.campaign_slots(campaigns), pairs, keep_all=True)
    outcome = {r.event_id: r.outcome for r in result.events.collect()}
    assert len(outcome) == 12
    assert outcome[6] == "no_age" and outcome[7] == "unknown_subscriber" and outcome[12] == "rejected"
    assert outcome[5] == "no_match" and outcome[11] == "no_match" and outcome[1] == "voucher_type_1"


def test_voucher_fields_blank_to_null(inputs):
    events, subs, campaigns, pairs = inputs
    result = tg.assign_vouchers(events, subs, tg.campaign_slots(campaigns), pairs)
    row = [r for r in result.vouchers.collect() if r.event_id == 9][0]
    assert row.domain is None and row.age == 35 and row.gender == "Female" and row.store_name == "S1"


def test_gender_rule(inputs):
    from pyspark.sql import functions as F
    events, subs, campaigns, pairs = inputs
    female_store = campaigns.withColumn("target_gender", F.when(F.col("store_id") == 1, F.lit("Female")))
    grants = _grants(tg.assign_vouchers(events, subs, tg.campaign_slots(female_store), pairs, use_gender=True))
    # Subscriber 01 is male: store 1's location and category rules no longer
    # accept it, its domain rule still does, and store 2's location takes over.
    assert grants[1] == (1, 3) and grants[2] == (1, 3) and grants[3] == (2, 1)
    assert 8 not in grants
    # Subscriber 04 is female and keeps store 1's category rule.
    assert grants[9] == (1, 2)


def test_cover_lookup_is_kept_for_crowded_cells_only(spark, odd_root, monkeypatch):
    cells = spark.createDataFrame([(1, i) for i in range(5)] + [(2, i) for i in range(2)], "_scell long, s_slot long")
    assert {r[0] for r in tg.in_crowded_cells(cells, 3).select("_scell").collect()} == {1}
    tables = [read_input(spark, odd_root, n) for n in ("dpi_events", "subscribers", "campaigns", "campaign_domains")]
    granted = lambda: norm_rows(tg.assign_vouchers(*tables[:2], tg.campaign_slots(tables[2]), tables[3]).vouchers.collect())
    compared = granted()
    monkeypatch.setattr(tg, "in_crowded_cells", lambda cells: cells)
    assert compared == granted() and compared


@pytest.fixture
def lookups_built(monkeypatch):
    """Grows by one each time that the campaign side of targeting is worked out."""
    built, build = [], tg.covering_lookup
    monkeypatch.setattr(tg, "covering_lookup", lambda *args: built.append(1) or build(*args))
    return built


def test_separate_commits_share_the_campaign_side(spark, small_root, lookups_built):
    assert append_vouchers_idempotent(spark, small_root).count() > 0
    assert len(lookups_built) == 1


def test_micro_batches_share_the_campaign_side(spark, inputs, lookups_built, tmp_path):
    events, subs, campaigns, pairs = inputs
    batch = VoucherBatch(subs, campaigns, pairs, str(tmp_path / "vouchers"), str(tmp_path / "quarantine"))
    messages = events.withColumns({"topic_partition": F.lit(0), "msg_offset": F.col("event_id"), "status": F.lit("ok")}).drop("event_id")
    for k in range(2):
        batch(messages.filter(F.col("msg_offset") % 2 == k), k)
    logged = spark.read.parquet(str(tmp_path / "vouchers")).collect()
    assert {r.msg_offset: (r.store_id, r.type_ad) for r in logged} == EXPECTED_DEFAULT and len(logged) == len(EXPECTED_DEFAULT)
    assert len(lookups_built) == 1
