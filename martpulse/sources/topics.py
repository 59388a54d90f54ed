"""Messages of topics as job inputs, and Kafka where its connector is on the classpath.

``topic_log`` keeps topics as files. On a live system the same jobs take
``kafka_stream`` as input, turned into a job's own columns by ``log_lines`` or
``feed_changes``, and ``write_kafka`` for output; the connector package must
be supplied to Spark (it is not bundled here).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of ``key, value, topic, partition, offset, timestamp`` (key and value as text).

    Positions are kept in the query's checkpoint; ``starting_offsets``
    ('latest', 'earliest' or a JSON map of partitions to offsets) only
    applies to a query's first run.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def _arrivals(messages: DataFrame, number: str, value: str) -> DataFrame:
    # Offsets count within a partition; its number in the high bits makes them unique in the topic.
    place = F.shiftleft(F.col("partition").cast("bigint"), 48).bitwiseOR(F.col("offset"))
    return messages.select(place.alias(number), F.col("timestamp").alias("arrived"), F.col("value").alias(value))


def message_place(number: str) -> tuple[Column, Column]:
    """``partition`` and ``offset`` of a message from its number in a job's columns."""
    return F.shiftright(number, 48).cast("int").alias("partition"), F.col(number).bitwiseAND((1 << 48) - 1).alias("offset")


def log_lines(messages: DataFrame) -> DataFrame:
    """Messages of the collector's topic as the log jobs take them: ``log_id, arrived, line``."""
    return _arrivals(messages, "log_id", "line")


def feed_changes(messages: DataFrame) -> DataFrame:
    """Messages of the change feed's topic as the feed jobs take them: ``seq, arrived, body``."""
    return _arrivals(messages, "seq", "body")


def write_kafka(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish ``key, value`` rows (with a ``topic`` column when ``topic`` is None) from a micro-batch."""
    writer = df.select(*[c for c in ("topic", "key", "value") if c in df.columns]).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()
