"""Message topics: the record stream and the count changelog.

A topic is a DataFrame with Kafka's columns ``(key, value, topic,
partition, offset, timestamp)``. ``read_topic`` loads one saved as a table
and ``stream_topic`` follows one as a stream; ``kafka_stream`` subscribes to
a live broker with the same columns (it needs Spark's Kafka connector on
the classpath). The decoders below work on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.codec import bytes_from_long, long_from_bytes
from topicpulse.functions.text import utf8_replacing
from topicpulse.schema import TOPIC_SCHEMA
from topicpulse.session import table_path

#: Table names of the two topics inside a data folder.
RECORD_TOPIC = "record_topic"
COUNT_TOPIC = "count_updates"


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A saved topic table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of topic Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic; yields the same columns as ``stream_topic``."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
        .select(*TOPIC_SCHEMA.fieldNames())
    )


def decode_records(topic: DataFrame) -> DataFrame:
    """``(partition, offset, key, value, ts)`` of the record stream.

    Key and value decode as UTF-8 with U+FFFD for bad bytes; null stays null.
    Nothing is de-duplicated or reordered.
    """
    return topic.select(
        "partition",
        "offset",
        utf8_replacing(F.col("key")).alias("key"),
        utf8_replacing(F.col("value")).alias("value"),
        F.col("timestamp").alias("ts"),
    )


def decode_counts(topic: DataFrame) -> DataFrame:
    """``(partition, seq, name, count, ts)`` of the count changelog.

    ``seq`` is the offset; ``count`` is the 8-byte big-endian value, null
    when the value is null or of another length.
    """
    return topic.select(
        "partition",
        F.col("offset").alias("seq"),
        utf8_replacing(F.col("key")).alias("name"),
        long_from_bytes(F.col("value")).alias("count"),
        F.col("timestamp").alias("ts"),
    )


def count_updates(topic: DataFrame) -> DataFrame:
    """Valid changelog updates ``(name, count, ts, order)``.

    Messages with a null key or a value that is not 8 bytes are skipped.
    ``order`` = (timestamp, partition, offset) totally orders the updates; a
    resent message is an update like any other.
    """
    # A decoded name is null exactly when the key is, and a decoded count
    # exactly when the value is not 8 bytes: testing the raw columns keeps
    # the decoding out of the pushed-down filter, so it runs once per message.
    valid = topic.where(F.col("key").isNotNull() & (F.octet_length("value") == 8))
    return decode_counts(valid).select("name", "count", "ts", F.struct("ts", "partition", "seq").alias("order"))


def count_messages(changelog: DataFrame) -> DataFrame:
    """Trailing-count rows ``(name, ts, delta, count)`` as changelog messages.

    The key is the name and the value its count in 8 bytes. Within one instant
    a name first counts down, then up, so ``delta * count`` rises with every
    row; it is the offset and puts equal times in order.
    """
    return changelog.select(
        F.encode("name", "UTF-8").alias("key"),
        bytes_from_long(F.col("count")).alias("value"),
        F.lit(COUNT_TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        (F.col("delta") * F.col("count")).cast("bigint").alias("offset"),
        F.col("ts").alias("timestamp"),
    )
