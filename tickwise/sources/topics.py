"""Broker topics through Spark's Kafka source and sink.

Reads yield the same columns as the stored topic archives (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so
every job runs unchanged on a live topic or on its archive. Writes take a
DataFrame with binary ``key`` and ``value``. The Kafka connector must be on
the classpath (``spark.jars.packages``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwise.session import configure


def read_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; offsets are tracked by the consuming query's checkpoint.

    ``max_offsets_per_trigger`` bounds each micro-batch; ``min_partitions``
    splits the offset ranges of a topic with few partitions over more tasks,
    so message decoding uses every core.
    """
    configure(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The whole retained content of ``topic`` as a batch DataFrame."""
    configure(spark)
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` rows from the executors (at-least-once)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def write_topic_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Continuously publish ``key``/``value`` rows of a stream; resumes from ``checkpoint``."""
    return (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
