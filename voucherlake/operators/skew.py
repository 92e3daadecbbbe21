"""Skew handling: finding hot keys and salting joins on them.

One phone number, domain or store may carry a large share of all rows. A
hash join or grouping on such a key sends all its rows to one task. The
helpers here find the hot keys from a sample and spread their rows over
several salted partitions; the other side of the join is replicated for
the hot keys only, so the extra data is bounded by the number of hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT = "_salt"


def hot_keys(df: DataFrame, key: str, fraction: float = 0.02, min_share: float = 0.002,
             seed: int = 7) -> list:
    """Keys holding at least ``min_share`` of a sample of ``df``'s rows.

    No more than ``1 / min_share`` keys can pass, so the list sent to the
    driver is bounded whatever the data size.
    """
    sample = df.select(key).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    rows = (counts.filter((F.col("_n") >= F.lit(max(2.0, min_share * total))) & F.col(key).isNotNull())
            .collect())
    return [r[key] for r in rows]


def _is_hot(col: Column, hot: Sequence) -> Column:
    return col.isin(*hot) if hot else F.lit(False)


def salt_rows(df: DataFrame, key: str, hot: Sequence, salts: int, spread_by: Sequence[str]) -> DataFrame:
    """Give rows of hot keys a salt in ``[0, salts)`` from a hash of ``spread_by``.

    Rows of the same ``spread_by`` values always get the same salt, so exact
    copies still meet in one task. Other keys get salt 0.
    """
    h = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts))
    return df.withColumn(SALT, F.when(_is_hot(F.col(key), hot), h).otherwise(F.lit(0)).cast("int"))


def replicate_hot(df: DataFrame, key: str, hot: Sequence, salts: int) -> DataFrame:
    """Repeat each row of a hot key once per salt; other rows get salt 0."""
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    return df.withColumn(SALT, F.explode(F.when(_is_hot(F.col(key), hot), every).otherwise(F.array(F.lit(0)))))


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes ``value`` of type ``kind`` takes in memory."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    if isinstance(kind, T.StructType):
        parts = [value_bytes(value[f.name], f.dataType) for f in kind.fields]
        return sum(parts, F.lit(8).cast("long"))
    if isinstance(kind, T.MapType):
        return value_bytes(F.map_keys(value), T.ArrayType(kind.keyType)) + value_bytes(
            F.map_values(value), T.ArrayType(kind.valueType))
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.NumericType, T.DatetimeType, T.BooleanType)):
            return F.coalesce(F.array_size(value), F.lit(0)).cast("long") * 8 + 24
        each = F.aggregate(value, F.lit(24).cast("long"), lambda n, x: n + value_bytes(x, kind.elementType))
        return F.coalesce(each, F.lit(24).cast("long"))
    return F.lit(8).cast("long")


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000, max_bytes: int = 256 << 20) -> DataFrame:
    """Hint a broadcast of ``df`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The size is measured (one pass over the already-small side), so the
    hint is only given to data whose size is known. Above the bounds a
    shuffled join is asked for: the planner judges by the size of the files
    read, and would broadcast a small table even after it was exploded into
    millions of rows.
    """
    return broadcast_small([df], max_rows, max_bytes)[0]


def broadcast_small(frames: Sequence[DataFrame], max_rows: int = 2_000_000,
                    max_bytes: int = 256 << 20) -> list[DataFrame]:
    """:func:`broadcast_if_small` for several frames, measured in one job."""
    if not frames:
        return []
    sizes = None
    for i, df in enumerate(frames):
        row = sum([value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields], F.lit(16).cast("long"))
        one = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row), F.lit(0)).alias("size")).select(
            F.lit(i).alias("i"), "n", "size")
        sizes = one if sizes is None else sizes.unionByName(one)
    small = {r["i"] for r in sizes.collect() if r["n"] <= max_rows and r["size"] <= max_bytes}
    return [F.broadcast(df) if i in small else df.hint("merge") for i, df in enumerate(frames)]
