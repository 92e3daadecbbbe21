"""Erasing phone numbers from all tables, over rows made up here and over the small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from voucherlake import schemas as s
from voucherlake.plans.erasure import erase_subscribers, messages_without_numbers
from voucherlake.sources.tables import read_input, table_path

from conftest import norm_rows

T0 = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)


def _clean(number):
    number = (number or "").strip(" \t\n\r")
    return "0" + number[-9:] if re.fullmatch(r"\+?84[0-9]{9}", number) else number or None


def test_messages_by_hand(spark):
    event = lambda number: json.dumps({f: None for f in s.EVENT_FIELDS} | {"msisdn": number})
    payloads = [event("0912345678"), event(" +84912345678 "), event("0912345679"), event(None), None, "",
                "{broken 84912345678", "{broken 984912345678", "x0912345678y 5", event("1") + " 0912345678", "{"]
    rows = [(0, i, None, T0, p) for i, p in enumerate(payloads)]
    requested = spark.createDataFrame([("0912345678",)], "number string")
    left = messages_without_numbers(spark.createDataFrame([*rows, *rows[:4]], s.DPI_MESSAGES), requested)
    assert sorted(r.msg_offset for r in left.collect()) == [2, 2, 3, 3, 4, 5, 7, 10]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_no_table_keeps_a_requested_number(spark, request, which, tmp_path):
    root, out = request.getfixturevalue(which), str(tmp_path / "erased")
    requests = read_input(spark, root, "subscribers").filter("load_id = 3")
    asked = {_clean(r.msisdn) for r in requests.select("msisdn").collect()} - {None}
    found = {r.table_name: (r.rows_before, r.rows_erased) for r in erase_subscribers(spark, root, requests, out).collect()}
    for name in ("subscribers", "dpi_events", "voucher_log"):
        rows = read_input(spark, root, name).collect()
        kept = [r for r in rows if _clean(r.msisdn) not in asked]
        assert norm_rows(read_input(spark, out, name).collect()) == norm_rows(kept)
        assert found[name] == (len(rows), len(rows) - len(kept))
    assert found["subscribers"][1] > 0 and set(found) == {"subscribers", "dpi_events", "dpi_messages", "voucher_log"}
    silver = spark.read.parquet(f"{out}/silver")
    assert silver.count() == read_input(spark, out, "dpi_events").select("event_id").distinct().count()
    assert not asked & {r[0] for r in silver.select("msisdn").distinct().collect()}
    leaders = spark.read.parquet(f"{out}/top_domains").agg(F.sum("access_count")).first()[0]
    assert leaders <= read_input(spark, out, "voucher_log").count()
    # The same requests again find nobody.
    read_input(spark, root, "domain_catalog").write.parquet(table_path(out, "domain_catalog"))
    assert {r.rows_erased for r in erase_subscribers(spark, out, requests, str(tmp_path / "again")).collect()} == {0}
