"""The voucher log sink: append-only, one partition per commit, idempotent.

Each run appends its vouchers as one commit. Rewriting a commit (a retry)
replaces that commit only, and rows whose key an earlier commit already
logged are skipped, so re-running a job never logs a voucher twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlake.operators.keyed import table_exists

COMMIT_NO = "commit_no"


def next_commit(spark: SparkSession, path: str) -> int:
    """The number after the log's latest commit; 0 for a new log."""
    if not table_exists(spark, path):
        return 0
    commits = spark.read.schema(T.StructType([T.StructField(COMMIT_NO, T.IntegerType())])).parquet(path)
    latest = commits.agg(F.max(COMMIT_NO)).first()[0]
    return 0 if latest is None else latest + 1


def append_once(df: DataFrame, path: str, commit_no: int, keys: Sequence[str] = ("event_id",),
                repeats: bool = True, within: tuple[int, int] | None = None) -> None:
    """Append ``df`` to the log at ``path`` as commit ``commit_no``.

    Keys already present in an earlier commit are not written again. The
    comparison runs against commits strictly before ``commit_no``, which are
    partition-pruned from the read, so a retry produces the same partition.
    A caller whose rows never repeat an earlier key passes ``repeats=False``
    and saves reading the log. ``within`` bounds the values of the first key in
    ``df``: stored files keep the range of their keys, and those outside it are
    not read, so appending new events does not go through the old ones.
    """
    spark = df.sparkSession
    rows = df
    if repeats and table_exists(spark, path):
        earlier = (spark.read.schema(_with_commit(df.schema)).parquet(path)
                   .filter(F.col(COMMIT_NO) < F.lit(int(commit_no))))
        if within is not None:
            earlier = earlier.filter(F.col(keys[0]).between(*within))
        earlier = earlier.select(*keys).distinct()
        rows = rows.join(earlier, list(keys), "left_anti")
    out = rows.withColumn(COMMIT_NO, F.lit(int(commit_no)).cast("int"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(COMMIT_NO).parquet(path))


def _with_commit(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != COMMIT_NO] + [T.StructField(COMMIT_NO, T.IntegerType())])


def read_voucher_log(spark, path: str, schema: T.StructType) -> DataFrame:
    """All logged vouchers, with the commit that wrote each."""
    return spark.read.schema(_with_commit(schema)).parquet(path)
