"""Message topics: a Kafka topic when the connector is available, otherwise folders.

Probe records are published as lines of text; landed raw messages are
Parquet files with their position on the topic. Both use Spark's own readers
and writers, so the streaming jobs also run with a plain file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlake.schemas import DPI_MESSAGES
from voucherlake.sources.tables import stream_input


def write_topic(messages: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Publish ``messages`` (text columns ``key`` and ``value``).

    With ``kafka_servers`` the rows go to the Kafka topic ``target``;
    otherwise the values, which must hold no line break, are appended as
    lines of text files under the folder ``target``.
    """
    if kafka_servers:
        (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", target).save())
        return
    messages.select("value").write.mode("append").text(target)


def land_messages(messages: DataFrame, target: str, files: int) -> None:
    """Land raw topic messages as ``files`` Parquet files in broker-time order.

    A file source then delivers them in order, a few files per micro-batch,
    as a topic would.
    """
    (messages.repartitionByRange(files, "received_at", "topic_partition", "msg_offset")
     .sortWithinPartitions("received_at", "topic_partition", "msg_offset")
     .write.mode("overwrite").parquet(target))


def land_in_order(messages: DataFrame, target: str, slices: int) -> None:
    """Land raw topic messages as ``slices`` files, each written after those with earlier messages.

    File sources deliver files by their time of writing, so a stream sees no
    message before one that was received earlier, however many it takes at once.
    """
    at = F.unix_micros("received_at")
    cuts = messages.agg(F.percentile_approx(at, [i / slices for i in range(1, slices)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:]):
        later = F.lit(True) if low is None else at > low
        messages.filter(later if high is None else later & (at <= high)).coalesce(1).write.mode("append").parquet(target)


def read_message_stream(spark: SparkSession, source: str, kafka_servers: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the probe topic from the earliest offset.

    Returns ``topic_partition``, ``msg_offset``, ``msg_key``, ``received_at``
    and ``payload`` for either a Kafka topic or a folder of landed messages.
    """
    if kafka_servers:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
               .option("subscribe", source).option("startingOffsets", "earliest").load())
        return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                          F.col("key").cast("string").alias("msg_key"), F.col("timestamp").alias("received_at"),
                          F.col("value").cast("string").alias("payload"))
    return stream_input(spark, source, DPI_MESSAGES, files_per_trigger)
