"""Parquet input tables, read with their declared schemas.

Every input lives at ``<root>/<name>.parquet``. The declared schema is
passed to the reader so that the scan never infers types and Parquet
column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voucherlake.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Timestamps are UTC, and so are the days and hours that jobs take from them.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def read_inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, root, n) for n in names]


def stream_input(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet file or folder as a stream with the given schema.

    A file source watches folders, so a single file is read as its folder
    filtered to that file name.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isFile():
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
