"""Order-dependent operators that stay distributed.

A global ``Window.orderBy`` without a partition moves every row into one
task. These operators get the same answers with range partitioning and
small per-partition summaries instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherlake.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_index(df: DataFrame, order_by: Sequence[str], start: int = 0, name: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 ... in ``order_by`` order and add ``start``.

    ``order_by`` must be a total order (unique per row). Rows are range
    partitioned and sorted within partitions; each row's position is its
    index inside its partition plus the sizes of all earlier partitions,
    which come from a small per-partition count. The ordered rows are
    checkpointed, because range partitioning samples its bounds anew each
    time it runs and the counts must belong to the same partitions.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = (df.repartitionByRange(int(n), *order_by).sortWithinPartitions(*order_by)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumns({"_pid": F.shiftright(F.col("_mid"), _ROW_BITS),
                                   "_pos": F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)})
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))).select("_pid", "_off")
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.lit(int(start)) + F.col("_off") + F.col("_pos") + 1).cast("long"))
            .drop("_mid", "_pid", "_pos", "_off"))


def first_k_distinct(df: DataFrame, key: str, k: int, pos: str = "pos") -> DataFrame:
    """The rows of the ``k`` smallest distinct ``key`` values, one row each.

    ``dense_rank`` filtered at ``k`` is planned as a group limit, so each map
    task forwards only its own first ``k`` key values.
    """
    w = Window.orderBy(F.col(key))
    top = df.withColumn("_dr", F.dense_rank().over(w)).filter(F.col("_dr") <= k).drop("_dr")
    one = top.dropDuplicates([key])
    return one.withColumn(pos, F.row_number().over(Window.orderBy(F.col(key))).cast("int"))


def first_k(df: DataFrame, order: Sequence[Column], k: int, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))


def prior_running_max(df: DataFrame, order_key: str, value: str, bucket_width: int = 1 << 20,
                      name: str = "prior_max") -> DataFrame:
    """For each row, the greatest ``value`` among rows with a smaller ``order_key``.

    ``order_key`` must be unique and integral. Rows are cut into buckets of
    ``bucket_width`` consecutive keys: a window inside each bucket gives the
    running maximum there, and the maxima of all earlier buckets come from a
    small per-bucket summary. No task ever holds more than one bucket.
    """
    b = F.floor(F.col(order_key) / F.lit(bucket_width)).cast("long")
    rows = df.withColumn("_bucket", b)
    per_bucket = rows.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    carried = per_bucket.withColumn(
        "_carry", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_carry")
    inside = Window.partitionBy("_bucket").orderBy(order_key).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.max(value).over(inside))
            .join(carried, "_bucket", "left")
            .withColumn(name, F.greatest(F.col("_inside"), F.col("_carry")))
            .drop("_bucket", "_inside", "_carry"))
