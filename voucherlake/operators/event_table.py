"""An event table that takes every event once.

Rows are stored in blocks of consecutive event ids, one folder each. Adding
rows compares them with the ids of their own blocks only, so a re-run, or a
delivery that repeats old events, never reads the rest of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlake.operators.keyed import table_exists

BLOCK = "id_block"
BLOCK_IDS = 1 << 24  # ids in a block: one to two gigabytes of probe events


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BLOCK, T.LongType())])


def add_events(rows: DataFrame, path: str, key: str = "event_id", block_ids: int = BLOCK_IDS) -> None:
    """Append the distinct ``rows`` whose ``key`` the table at ``path`` does not hold yet.

    Rows that share a key are taken as copies. They are sorted into ranges of
    the key once; copies meet there, and every file holds a narrow range.
    """
    new = rows.repartitionByRange(key).distinct().withColumn(BLOCK, F.floor(F.col(key) / F.lit(block_ids)))
    if table_exists(rows.sparkSession, path):
        touched = rows.select(F.floor(F.col(key) / F.lit(block_ids)).alias(BLOCK)).distinct()
        stored = rows.sparkSession.read.schema(_stored_schema(rows.schema)).parquet(path)
        # One number per stored block at most, as many as the table has folders.
        stored = stored.filter(F.col(BLOCK).isin([b[0] for b in touched.collect()]))
        new = new.join(stored.select(key, BLOCK), [key, BLOCK], "left_anti").select(*rows.columns, BLOCK)
    new.write.mode("append").partitionBy(BLOCK).parquet(path)


def read_events(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored events."""
    return spark.read.schema(_stored_schema(schema)).parquet(path).drop(BLOCK)
