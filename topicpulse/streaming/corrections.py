"""Corrections of a published trailing-hour changelog.

A changelog that others have already read can't be rewritten under them.
Messages that come later are followed as a stream instead, and every batch
publishes which rows no longer hold and which take their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators.trailing import corrected_log, log_corrections, name_occurrences, net_corrections
from topicpulse.sources.topics import decode_records, stream_topic

_SCHEMA = "action string, name string, ts timestamp, delta int, count bigint, batch_id bigint"


def read_corrections(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """``(action, name, ts, delta, count)``: the corrections of all batches (or those ``before`` one) taken together."""
    kept = spark.read.schema(_SCHEMA).parquet(f"{out_dir}/corrections")
    kept = kept if before is None else kept.where(F.col("batch_id") < before)
    return net_corrections(kept.withColumn("sign", F.when(F.col("action") == "add", 1).otherwise(-1)))


def run_late_corrections(
    spark: SparkSession, log: DataFrame, source: str, out_dir: str, window_seconds: int = 3600, max_files_per_trigger: int | None = None
) -> None:
    """Correct the changelog ``log`` by the messages that ``source`` holds now, then stop.

    Messages may be of any time, new or long past. Each batch writes
    ``corrections/batch_id=<b>`` against the log as corrected by the batches
    before it, so a repeated batch gives the same rows. Calling again with the
    same ``out_dir`` takes only new messages.
    """
    def correct(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        current = corrected_log(log, read_corrections(session, out_dir, batch_id))
        found = log_corrections(current, name_occurrences(decode_records(batch)), window_seconds)
        found.write.mode("overwrite").parquet(f"{out_dir}/corrections/batch_id={batch_id}")

    # The first batch reads an empty table of corrections, not a missing folder.
    spark.createDataFrame([], _SCHEMA).drop("batch_id").write.mode("overwrite").parquet(f"{out_dir}/corrections/batch_id=-1")
    query = (
        stream_topic(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(correct)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/corrections")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
