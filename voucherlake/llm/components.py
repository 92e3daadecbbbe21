"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every linked id.

    ``links`` has ``a`` and ``b``. Each pass ties the greater neighbours of
    a node to its least one, then the smaller neighbours; passes grow with
    the logarithm of the longest chain. Every pass is written to the shared
    folder, so a lost executor costs one pass. Ids without a link are absent.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = written(links.join(least, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("l"))
                        .select(F.col("l.b").alias("a"), F.col("l.m").alias("b")).filter("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
