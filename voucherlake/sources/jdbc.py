"""Relational tables over JDBC: bulk append and parallel range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 10_000) -> None:
    """Bulk-append ``df`` to ``table``, ``batch_size`` rows per statement batch."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in full, split into ``partitions`` ranges of ``partition_column``.

    The bounds come from one ``min``/``max`` query; each range is read by its
    own task.
    """
    props = properties or {}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (spark.read.jdbc(url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                                   f"FROM {table}) b", properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)


def voucher_log_round_trip(log: DataFrame, url: str, table: str = "log_voucher",
                           partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Append the voucher log to a relational table and read it back split on id."""
    write_jdbc_table(log, url, table, properties)
    back = read_jdbc_table(log.sparkSession, url, table, "id", partitions, properties)
    return back.select(*[F.col(c) for c in log.columns])
