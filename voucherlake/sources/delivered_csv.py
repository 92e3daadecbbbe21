"""CSV deliveries read without changing any text.

Files have a header line, commas between fields, and quotes around fields that
hold a comma, a quote or a line break, with quotes inside doubled. A file is
read by one task, because only its start tells whether a line break is inside
quotes: large deliveries should come in several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BROKEN = "_broken_record"


def _typed(field: T.StructField) -> Column:
    """A field's value: text as it stands (empty if missing), anything else cast; null if it cannot be."""
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.col(field.name), F.lit("")).alias(field.name)
    return F.col(field.name).try_cast(field.dataType).alias(field.name)


def import_csv(spark: SparkSession, source: str, schema: T.StructType, table: str, rejected: str) -> DataFrame:
    """Read the CSV file or folder ``source`` into a typed Parquet table; returns the table.

    Null and empty text cannot be told apart in such files and both become
    empty text; an empty field of another type becomes null. Records with a
    wrong number of fields, or with text where ``schema`` wants a number or a
    time, go to the table ``rejected`` as they were read. Files whose header
    names other columns are refused. Both tables are replaced.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(_BROKEN, T.StringType())])
    # Quotes are escaped by doubling, so a backslash is a character like any other.
    records = spark.read.schema(texts).csv(source, header=True, escape='"', multiLine=True, enforceSchema=False,
                                           columnNameOfCorruptRecord=_BROKEN)
    unreadable = F.col(_BROKEN).isNotNull()
    for f in schema.fields:
        if not isinstance(f.dataType, T.StringType):
            unreadable = unreadable | (F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
    seen = Observation()
    (records.withColumn("_bad", unreadable).observe(seen, F.count_if("_bad").alias("bad")).filter(~F.col("_bad"))
     .select(*map(_typed, schema.fields)).write.mode("overwrite").parquet(table))
    # Deliveries are seldom damaged, so they are read again only when they are.
    damaged = records.filter(unreadable) if seen.get["bad"] else spark.createDataFrame([], texts)
    damaged.write.mode("overwrite").parquet(rejected)
    return spark.read.schema(schema).parquet(table)
