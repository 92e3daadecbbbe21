"""Broadcasts are bounded by measured rows and bytes."""

from pyspark.sql import functions as F

from voucherlake.operators.skew import broadcast_if_small, broadcast_small


def _hinted(df) -> bool:
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def test_few_long_rows_are_not_broadcast(spark):
    short = spark.range(10).withColumn("words", F.array(F.lit("a")))
    long = spark.range(10).withColumn("words", F.array(F.lit("a" * 5000), F.lit(None)))
    hinted = [_hinted(df) for df in broadcast_small([short, long], max_bytes=20_000)]
    assert hinted == [True, False]
    assert not _hinted(broadcast_if_small(short, max_rows=9))


def test_sizes_of_nested_null_and_missing_values(spark):
    odd = spark.createDataFrame([(None, None, None), ({"a": 1}, ("b", [1.0]), [("c",), None])],
                                "m map<string,int>, `s.t` struct<x:string,y:array<double>>, l array<struct<z:string>>")
    assert _hinted(broadcast_if_small(odd)) and _hinted(broadcast_if_small(odd.limit(0)))
    assert not _hinted(broadcast_if_small(odd, max_bytes=100))


def test_many_rows_from_a_small_table_are_not_broadcast(spark):
    exploded = spark.range(10).select("id", F.explode(F.sequence(F.lit(1), F.lit(1000))).alias("k"))
    (large,) = broadcast_small([exploded], max_rows=100)
    plan = spark.range(50).withColumnRenamed("id", "k").join(large, "k")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
