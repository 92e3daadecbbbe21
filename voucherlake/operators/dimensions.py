"""Dimension loading operators: insert-if-absent, conforming, integrity, sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherlake.functions.cleaning import domain_key
from voucherlake.schemas import (CAMPAIGN_CATEGORIES, CATEGORY_CHARS, CRM_ADDRESS_CHARS, DOMAIN_CHARS,
                                 VALID_GENDERS)
from voucherlake.session import checkpoint_root


def first_per_key(df: DataFrame, key: Column, order_by: Sequence[str], key_name: str = "_key") -> DataFrame:
    """One row per ``key``: the one with the least ``order_by`` values."""
    cols = df.columns
    return (df.withColumn(key_name, key).groupBy(key_name)
            .agg(F.min_by(F.struct(*cols), F.struct(*order_by)).alias("_r"))
            .select(key_name, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def insert_ignore(existing: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is not stored yet (stored rows win).

    ``incoming`` must already hold one row per key. The result is what an
    insert-if-absent load appends; loading the same rows again appends nothing.
    """
    if existing is None:
        return incoming
    return incoming.join(existing.select(key), key, "left_anti")


def conform_subscribers(df: DataFrame) -> DataFrame:
    """Fit subscriber rows to the declared columns.

    The address is cut to its first 255 characters and a gender other than
    exactly ``Male`` or ``Female`` is stored as null; the age is kept as is.
    """
    return df.withColumns({
        "address": F.substring(F.col("address"), 1, CRM_ADDRESS_CHARS),
        "gender": F.when(F.col("gender").isin(*VALID_GENDERS), F.col("gender")),
    })


def loadable_subscribers(subscribers: DataFrame) -> DataFrame:
    """First delivered row per exact msisdn, conformed."""
    first = first_per_key(subscribers, F.col("msisdn"), ["load_id", "line_no"]).drop("_key")
    return conform_subscribers(first).select("msisdn", "age", "gender", "address", "load_id", "line_no")


def loadable_domains(catalog: DataFrame) -> DataFrame:
    """First row per case-insensitive domain key, non-blank domains only, conformed.

    Returns ``domain_key``, ``domain`` and ``category`` (cut to 255 and 100
    characters) plus the row's ``load_id`` and ``line_no``.
    """
    usable = catalog.filter(F.col("domain").isNotNull() & (F.col("domain") != ""))
    first = first_per_key(usable, domain_key(F.col("domain")), ["load_id", "line_no"], "domain_key")
    return first.select("domain_key", F.substring("domain", 1, DOMAIN_CHARS).alias("domain"),
                        F.substring("category", 1, CATEGORY_CHARS).alias("category"), "load_id", "line_no")


def enforce_foreign_key(child: DataFrame, parent: DataFrame, key: str,
                        parent_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into (rows whose ``key`` is null or known, orphan rows)."""
    parent_key = parent_key or key
    known = parent.select(F.col(parent_key).alias("_pk")).distinct()
    linked = child.filter(F.col(key).isNotNull())
    kept = linked.join(known, F.col(key) == F.col("_pk"), "left_semi").unionByName(child.filter(F.col(key).isNull()))
    orphans = linked.join(known, F.col(key) == F.col("_pk"), "left_anti")
    return kept, orphans


def campaign_problems(campaigns: DataFrame) -> DataFrame:
    """The first rule each campaign row breaks, or no row if it breaks none.

    Checked in order: location, radius present, radius positive, a valid age
    band, a known target category, and not repeating an earlier campaign
    (all attributes but id and target domains equal, nulls equal). Repeats
    are found with a grouping on the attributes and a join back, so a very
    common campaign is never gathered into one task.
    """
    content = [c for c in campaigns.columns if c not in ("store_id", "target_domains")]
    firsts = campaigns.groupBy(*content).agg(F.min("store_id").alias("_first_id"))
    a, b = campaigns.alias("a"), firsts.alias("b")
    cond = None
    for c in content:
        e = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        cond = e if cond is None else cond & e
    flagged = a.join(b, cond, "left").select("a.*", "b._first_id")
    reason = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing_location"))
              .when(F.col("target_radius").isNull(), F.lit("missing_radius"))
              .when(F.col("target_radius") <= 0, F.lit("bad_radius"))
              .when(F.col("min_age").isNull() | F.col("max_age").isNull() | (F.col("min_age") > F.col("max_age")),
                    F.lit("bad_age_band"))
              .when(F.col("target_category").isNull() | ~F.col("target_category").isin(*CAMPAIGN_CATEGORIES),
                    F.lit("bad_category"))
              .when(F.col("_first_id") < F.col("store_id"), F.lit("repeat")))
    return flagged.select("store_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def hashed_rank_sample(candidates: DataFrame, group: str, item: str, n: int, seed: int = 42,
                       name: str = "_rk") -> DataFrame:
    """Up to ``n`` items per group, the ones with the smallest seeded MD5.

    The hash is the hexadecimal MD5 of ``'<seed>|<group>|<item>'``; it is
    deterministic and identical across engines. The rank filter is planned
    as a group limit, so each task forwards at most ``n`` items per group.
    """
    w = Window.partitionBy(group).orderBy(seeded_hash(group, item, seed), F.col(item))
    return candidates.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n).drop(name)


def seeded_hash(group: str, item: str, seed: int) -> Column:
    """The hexadecimal MD5 of ``'<seed>|<group>|<item>'``."""
    return F.md5(F.concat(F.lit(f"{seed}|"), F.col(group).cast("string"), F.lit("|"), F.col(item)))


def sample_within(groups: DataFrame, items: DataFrame, group: str, item: str, within: str, n: int, seed: int = 42,
                  expected: int = 32, chunks: int = 32) -> DataFrame:
    """``hashed_rank_sample`` of the items that share a group's ``within`` value (``group``, ``item``).

    Groups and items pair up in great numbers, so a pair is dropped where it
    arises unless its hash is among the lowest: the limit lets about
    ``expected`` items of each group pass. The few groups that get too few
    that way are ranked over all their items. Items are cut into ``chunks``,
    so that a frequent ``within`` value is shared by many tasks. ``groups``
    has one row per ``group`` value.
    """
    c = F.col
    groups, items = groups.select(group, within).filter(c(within).isNotNull()), items.select(item, within)
    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = items.groupBy(within).agg(F.count(F.lit(1)).alias("_size"))
    # The first eight hexadecimal digits of the highest hash that passes; "g" is above all digits.
    limit = F.when(c("_size") > expected, F.lpad(F.lower(F.hex(F.floor(F.lit(float(expected << 32)) / c("_size")))), 8, "0")).otherwise("g")
    asking = groups.join(sizes.withColumn("_limit", limit), within)
    spread = asking.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).repartition(parts, within, "_chunk")
    cut = items.withColumn("_chunk", F.pmod(F.xxhash64(item), F.lit(chunks)).cast("int")).repartition(parts, within, "_chunk")
    low = spread.join(cut.hint("merge"), [within, "_chunk"]).filter(F.substring(seeded_hash(group, item, seed), 1, 8) < c("_limit"))
    checkpoint_root(groups.sparkSession)
    picked = hashed_rank_sample(low.select(group, item), group, item, n, seed).checkpoint()
    got = picked.groupBy(group).agg(F.count(F.lit(1)).alias("_got"))
    short = asking.join(got, group, "left").filter(F.coalesce("_got", F.lit(0)) < F.least(c("_size"), F.lit(n))).select(group, within)
    rest = hashed_rank_sample(short.join(items, within).select(group, item), group, item, n, seed)
    return picked.join(short.select(group), group, "left_anti").unionByName(rest)
