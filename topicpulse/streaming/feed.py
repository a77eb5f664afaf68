"""Publishing segment files to a record log.

The lines of newly chosen files are first timed and kept as messages in a
backlog folder. A stream then moves the backlog to the log, a bounded number
of its files per trigger; its checkpoint and the log's own commit record see
to it that every message is published once, also after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.times import SLOT_SECONDS, file_slot
from topicpulse.operators.feed import timed_records
from topicpulse.schema import TOPIC_SCHEMA
from topicpulse.sources.topics import RECORD_TOPIC

_BACKLOG_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, file_name string"


def record_messages(timed: DataFrame, partitions: int) -> DataFrame:
    """Timed lines as messages with a topic's columns, and their ``file_name``.

    A file's lines share a partition. The offset is made of the file's slot and
    the line number, so it rises with both and never depends on the run.
    """
    slot = F.floor(F.coalesce(F.unix_seconds(file_slot(F.col("file_name"))), F.lit(0)) / SLOT_SECONDS)
    return timed.select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.lit(RECORD_TOPIC).alias("topic"),
        F.pmod(F.xxhash64("file_name"), F.lit(partitions)).cast("int").alias("partition"),
        (F.shiftleft(slot.cast("bigint"), 32) + F.col("line_no")).alias("offset"),
        F.col("ts").alias("timestamp"),
        "file_name",
    )


def run_record_feed(
    spark: SparkSession, lines: DataFrame, files: DataFrame, out_dir: str, partitions: int = 8, max_files_per_trigger: int = 16
) -> None:
    """Publish the lines of ``files`` that aren't in the log yet, then stop.

    ``out_dir`` receives ``log/`` with a topic's columns, ``backlog/`` and the
    checkpoint. Calling again with the same ``out_dir`` goes on where the last
    run stopped and takes files listed since.
    """
    backlog = f"{out_dir}/backlog"
    spark.createDataFrame([], _BACKLOG_SCHEMA).write.mode("append").parquet(backlog)
    taken = spark.read.schema(_BACKLOG_SCHEMA).parquet(backlog).select("file_name").distinct()
    timed = timed_records(lines, files.join(taken, "file_name", "left_anti"))
    record_messages(timed, partitions).write.mode("append").parquet(backlog)
    query = (
        spark.readStream.schema(_BACKLOG_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(backlog)
        .select(*TOPIC_SCHEMA.fieldNames())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/log")
        .trigger(availableNow=True)
        .start(f"{out_dir}/log")
    )
    query.awaitTermination()
