"""Counting and ranking operators over the voucher log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["new_category", "domain"]


def domain_access_counts(log: DataFrame, by: Sequence[str] = PAIR) -> DataFrame:
    """Vouchers per (category, domain); null values form their own groups.

    Partial aggregation runs before the shuffle, so a hot pair costs one row
    per map task rather than one task holding all its rows.
    """
    return log.groupBy(*by).agg(F.count(F.lit(1)).alias("access_count"))


def rank_within(counts: DataFrame, group: str = "new_category", value: str = "access_count",
                tie: str | None = None) -> DataFrame:
    """Add ``rank``: 1 + the number of rows in the group with a higher value."""
    order = [F.col(value).desc()] + ([F.col(tie).asc_nulls_first()] if tie else [])
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def top_k_with_ties(counts: DataFrame, k: int = 5, group: str = "new_category",
                    value: str = "access_count") -> DataFrame:
    """Rows whose rank in the group is at most ``k``; ties at the cut are kept.

    The filter sits directly on the rank, which lets Spark plan a
    ``WindowGroupLimit``: every map task keeps only its local top ``k`` per
    group before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


def top_domains_by_category(log: DataFrame, k: int = 5) -> DataFrame:
    """The leading domains of each category by vouchers, ties kept."""
    return top_k_with_ties(domain_access_counts(log), k)


def one_row_per_domain(top: DataFrame) -> DataFrame:
    """Collapse leaders to one row per domain, as a domain-keyed table stores them.

    The highest count wins; a tie goes to the category first in code-point
    order, a null category last. Rows with a null domain are excluded.
    """
    rows = top.filter(F.col("domain").isNotNull())
    order = F.struct((-F.col("access_count")).alias("c"), F.col("new_category").isNull().alias("n"),
                     F.col("new_category").alias("k"))
    cols = top.columns
    return (rows.groupBy("domain").agg(F.min_by(F.struct(*cols), order).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))
