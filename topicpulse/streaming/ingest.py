"""Streaming ingestion of segment lines.

``run_rate_limited_ingest`` works off a backlog of listed files in the order
of their slots, a bounded number of files per trigger. ``run_listed_file_ingest`` follows the
feed's file list as a stream and reads the lines of every newly listed file
once, however late or out of order it is listed. ``run_segment_file_ingest``
follows the segment files themselves. All write each batch under its batch id with replace semantics, so a retried batch rewrites the
same files, and the checkpoint records what was already taken.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.functions.text import utf8_dropping, utf8_replacing
from topicpulse.functions.times import SEGMENT_SUFFIX
from topicpulse.sources.segments import file_name_of, lines_of_files, numbered_lines, placed_lines

#: Columns of the feed's file list.
INDEX_SCHEMA = "position bigint, path string, published_at timestamp"
_QUEUE_SCHEMA = "file_name string, portion bigint"


def run_rate_limited_ingest(
    spark: SparkSession, lines: DataFrame, files: DataFrame, out_dir: str, max_files_per_trigger: int = 4
) -> None:
    """Read the lines of every file of ``files`` once, at most ``max_files_per_trigger`` per batch.

    ``queue/`` lists the names by slot in numbered portions of that size, one small
    file each. Every trigger sees one more file of the queue and takes the
    portion with its own number, so the order doesn't hang on the files' times.
    Calling again with the same ``out_dir`` goes on where the last run stopped
    and queues files listed since. Lines are decoded with invalid bytes deleted;
    rows ``(file_name, line_no, value)`` land in ``rows/batch_id=<b>``.
    """
    queue = f"{out_dir}/queue"
    _queue_files(spark, files, queue, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        portion = batch.sparkSession.read.schema(_QUEUE_SCHEMA).parquet(queue).where(F.col("portion") == batch_id)
        names = [row.file_name for row in portion.collect()]  # at most max_files_per_trigger
        chosen = lines.where(F.col("file_name").isin(names))
        rows = chosen.select("file_name", "line_no", utf8_dropping(F.col("line")).alias("value"))
        rows.write.mode("overwrite").parquet(f"{out_dir}/rows/batch_id={batch_id}")

    query = (
        spark.readStream.schema(_QUEUE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(queue)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/ingest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _queue_files(spark: SparkSession, files: DataFrame, queue: str, size: int) -> None:
    """Append the files that aren't queued yet, by slot, as one queue file for each portion."""
    waiting, portions = files.select("file_name").distinct(), 0
    try:
        queued = spark.read.schema(_QUEUE_SCHEMA).parquet(queue)
    except AnalysisException:  # the first run
        pass
    else:
        waiting = waiting.join(queued, "file_name", "left_anti")
        portions = queued.agg(F.coalesce(F.max("portion") + 1, F.lit(0))).first()[0]
    if waiting.isEmpty():
        return
    place = F.row_number().over(Window.orderBy("file_name")) - 1
    numbered = waiting.select("file_name", (F.floor(place / size) + portions).alias("portion"))
    numbered.sortWithinPartitions("file_name").write.option("maxRecordsPerFile", size).mode("append").parquet(queue)


def run_segment_file_ingest(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Follow the segment files that land in ``folder``, and read each once.

    Rows are those of ``read_segment_files``: ``(file_name, line_no, line)``,
    written to ``rows/batch_id=<b>``. A file counts by its name and not by its
    slot or age, so old slots that land late are read like any other. Calling
    again with the same ``out_dir`` reads what has landed since.
    """
    reader = spark.readStream.format("text").option("pathGlobFilter", "*" + SEGMENT_SUFFIX).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        numbered_lines(batch).write.mode("overwrite").parquet(f"{out_dir}/rows/batch_id={batch_id}")

    query = (
        placed_lines(reader.load(folder))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/files")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_listed_file_ingest(
    spark: SparkSession,
    index_source: str,
    lines: DataFrame,
    out_dir: str,
) -> None:
    """Ingest the lines of each newly listed file exactly once.

    ``index_source`` is a folder of file-list rows ``(position, path,
    published_at)`` that grows as files are published; ``lines`` is the
    ``(file_name, line_no, line)`` table of all segment lines. A file name
    seen before is skipped (streaming de-duplication keeps one key per file
    in state). Each batch reads the lines between its first and last file.
    """
    listed = (
        spark.readStream.schema(INDEX_SCHEMA)
        .option("latestFirst", "false")
        .parquet(index_source)
        .select(file_name_of(F.col("path")).alias("file_name"), "published_at")
        .dropDuplicates(["file_name"])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("file_name").agg(F.min("published_at").alias("published_at"))
        rows = lines_of_files(lines, files).select(
            "file_name", "line_no", "published_at", utf8_replacing(F.col("line")).alias("value")
        )
        rows.write.mode("overwrite").parquet(f"{out_dir}/rows/batch_id={batch_id}")

    query = (
        listed.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/listing")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows written by an ingest run, with the batch that wrote them."""
    return spark.read.parquet(f"{out_dir}/rows")
