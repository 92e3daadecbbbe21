"""Column functions: distance, blanks, coordinate reading and JSON messages."""

import json
import math

from pyspark.sql import functions as F

from voucherlake.functions import (blank_to_null, coordinate_reject_reason, decode_events, domains_to_text,
                                   encode_events, haversine, parse_coordinate, within_radius)


def test_haversine_matches_formula(spark):
    df = spark.createDataFrame([(10.0, 100.0, 10.5, 100.0), (12.5, 102.5, 12.5, 102.5)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), 1.0)).collect()]
    assert math.isclose(got[0], 55.597, abs_tol=1e-3)
    assert got[1] == 0.0
    scaled = df.select(haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert math.isclose(scaled, got[0] / 100, rel_tol=1e-12)


def test_within_radius_rejects_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 2.0), (1.0, float("nan")), (None, 2.0), (2.0, 2.0)],
                               "d double, r double")
    got = [r[0] for r in df.select(within_radius(F.col("d"), F.col("r"))).collect()]
    assert [bool(x) for x in got] == [True, False, False, False, True]


def test_parse_coordinate(spark):
    texts = [" 12.5 ", "1e1", "nan", "NaN", "-1.5E-2", "+.5", "5.", "12,5", "abc", "-", "N/A", "null", "", None, "\t7\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_coordinate(F.col("t"))).collect()]
    assert got[0] == 12.5 and got[1] == 10.0 and math.isnan(got[2]) and math.isnan(got[3])
    assert got[4] == -0.015 and got[5] == 0.5 and got[6] == 5.0 and got[14] == 7.0
    assert got[7:14] == [None] * 7


def test_reject_reasons(spark):
    rows = [("1", "2"), ("", "2"), ("1", None), (" ", "2"), ("abc", "2"), ("nan", "1e1"), ("12,5", "1")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(coordinate_reject_reason(F.col("a"), F.col("b"))).collect()]
    assert got == [None, "missing_coordinate", "missing_coordinate", "missing_coordinate", "bad_coordinate",
                   None, "bad_coordinate"]


def test_blank_to_null_by_type(spark):
    df = spark.createDataFrame([("", float("nan")), ("0", 0.0), (" ", 1.0), ("NaN", None)], "s string, d double")
    got = df.select(blank_to_null(F.col("s")), blank_to_null(F.col("d"), df.schema["d"].dataType)).collect()
    assert [tuple(r) for r in got] == [(None, None), ("0", 0.0), (" ", 1.0), ("NaN", None)]


def test_domains_to_text(spark):
    df = spark.createDataFrame([(["b.x", "a.x", "b.x"],), ([],), (None,)], "d array<string>")
    assert [r[0] for r in df.select(domains_to_text(F.col("d"))).collect()] == ["a.x,b.x", "", ""]


def test_encode_decode_round_trip(spark):
    # Made-up probe fields, including nulls and non-ASCII text.
    rows = [("0300000001", "12.5", None, "a.example", "Tech", "Tỉnh Ân", "01"),
            (None, "", "100.25", "", None, "TP \"X\"", None)]
    cols = ["msisdn", "latitude", "longitude", "domain", "new_category", "province_name", "province_id"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    enc = encode_events(df)
    for r in enc.select("value").collect():
        assert sorted(json.loads(r[0]).keys()) == sorted(cols)
    back = enc.select(decode_events(F.col("value")).alias("m")).select("m.*")
    assert [tuple(r)[1:] for r in back.collect()] == rows
    assert {r[0] for r in back.collect()} == {"ok"}


def test_decode_marks_non_objects(spark):
    # Made-up payloads: numbers as JSON numbers, a cut-off object and non-JSON text.
    payloads = ['{"msisdn": "01", "latitude": 12.50, "longitude": 1e1, "extra": 5}',
                '{"msisdn": "01", "latitude": "12.5"', "", "abc", "[1, 2]", "null", None, '{"msisdn": null}']
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    got = df.select(decode_events(F.col("payload")).alias("m")).select("m.status", "m.msisdn", "m.latitude",
                                                                       "m.longitude").collect()
    assert tuple(got[0]) == ("ok", "01", "12.50", "1e1")
    assert [r[0] for r in got[1:7]] == ["corrupt"] * 6
    assert all(r[1] is None for r in got[1:7])
    assert tuple(got[7]) == ("ok", None, None, None)
