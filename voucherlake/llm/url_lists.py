"""Blocking and allowing captured URLs by lists that change over time.

Dated list entries become validity intervals; every capture is then judged
by the entries that were active when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherlake.operators.skew import broadcast_if_small

_HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """One row per time that an entry was on a list: ``[valid_from, valid_to)``.

    ``changes`` has ``list_name``, ``domain``, ``listed`` (true: put on the
    list, false: taken off) and ``changed_at``. Of changes at the same
    moment the removal counts last. Rows without domain or time are void.
    """
    order = Window.partitionBy("list_name", "domain").orderBy("changed_at", F.col("listed").desc())
    return (changes.select("list_name", F.lower(F.trim("domain")).alias("domain"), "listed", "changed_at")
            .filter("domain <> '' AND changed_at IS NOT NULL AND listed IS NOT NULL")
            .withColumn("valid_to", F.lead("changed_at").over(order))
            .filter("listed AND (valid_to IS NULL OR valid_to > changed_at)")
            .select("list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def _domains(url: Column) -> Column:
    """The URL's host and every parent domain, most specific first."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    return F.transform(F.array(F.split(host, r"\.")), lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p)), lambda i: F.concat_ws(".", F.slice(p, i, F.size(p)))))[0]


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with the list entries active at its fetch time and the decision.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``; lists named
    ``allow`` override the others for the same or a wider domain. Returns
    the three columns with ``domain`` (of the deciding entry), ``lists`` and
    ``blocked``. A null URL or time matches nothing and is not blocked.
    """
    # A domain's whole history travels as one row, so the join never multiplies captures.
    history = validity_intervals(changes).groupBy("domain").agg(
        F.collect_list(F.struct("list_name", "valid_from", "valid_to")).alias("history"))
    asked = (captures.select("capture_id", "url", "fetched_at", F.posexplode(_domains(F.coalesce("url", F.lit(""))))
                             .alias("depth", "domain")))
    active = F.filter("history", lambda h: (h["valid_from"] <= F.col("fetched_at"))
                      & (h["valid_to"].isNull() | (F.col("fetched_at") < h["valid_to"])))
    found = (asked.join(broadcast_if_small(history), "domain").withColumn("active", active)
             .filter(F.size("active") > 0)
             .groupBy("capture_id", "url", "fetched_at")
             .agg(F.min(F.struct("depth", "domain", F.array_sort(F.array_distinct(F.transform("active", lambda h: h["list_name"]))).alias("lists"))).alias("m")))
    keys = ["capture_id", "url", "fetched_at"]
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return captures.alias("c").join(found.alias("f"), same, "left").select(
        *[f"c.{k}" for k in keys], F.col("m.domain").alias("domain"),
        F.coalesce("m.lists", F.array().cast("array<string>")).alias("lists"),
        F.coalesce(~F.array_contains("m.lists", "allow"), F.lit(False)).alias("blocked"))
