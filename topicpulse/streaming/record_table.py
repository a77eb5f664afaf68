"""A clean table of records, kept up to date as segment files are published.

Every record stands in the table once, in its newest version, stored by day of
its time. A batch reads the lines of the newly published files and rewrites
just the days that it touches, in a folder of its own:

* ``files/batch_id=<b>``: the files the batch took, so none is taken twice;
* ``days/batch_id=<b>/day=<d>``: the days it wrote;
* ``contents/batch_id=<b>``: which batch wrote each day of the table as it now
  stands. It is written last, and with it the batch counts.

A batch only reads what earlier batches wrote, so one that broke off is
repeated with the same result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.names import entry_names
from topicpulse.functions.text import field, nonempty
from topicpulse.functions.times import parse_feed_time
from topicpulse.schema import ID_FIELD, NAMES_FIELD, RECORD_COLUMNS, TIME_FIELD
from topicpulse.sources.segments import file_name_of, lines_of_files, with_fields
from topicpulse.streaming.ingest import INDEX_SCHEMA

SOURCE_FIELD, URL_FIELD, THEMES_FIELD = (RECORD_COLUMNS.index(c) for c in ("SourceCommonName", "DocumentIdentifier", "Themes"))
_FILES_SCHEMA = "file_name string, published_at timestamp, batch_id bigint"
_CONTENTS_SCHEMA = "day date, written_by bigint, batch_id bigint"
CLEAN_COLUMNS = ["record_id", "event_time", "source", "url", "themes", "names", "file_name"]
#: The greatest is a record's newest version.
_VERSION = ["published_at", "file_name", "line_no"]
TABLE_SCHEMA = (
    "record_id string, event_time timestamp, source string, url string, themes array<string>, names array<string>, "
    "file_name string, published_at timestamp, line_no bigint, day date"
)


def clean_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The usable records of ``files`` (file_name, published_at) as rows of ``TABLE_SCHEMA``.

    A record has 24 fields or more, an id and a valid time. Empty texts are
    null; the lists hold each non-empty text once, in order of appearance.
    """
    published = files.select("file_name", "published_at")
    fields = F.col("fields")
    themes = F.array_distinct(F.split(field(fields, THEMES_FIELD), ";", -1))
    times = parse_feed_time(field(fields, TIME_FIELD))
    record = F.struct(
        field(fields, ID_FIELD).alias("record_id"),
        F.when(F.size(fields) > NAMES_FIELD, times).alias("event_time"),
        nonempty(field(fields, SOURCE_FIELD)).alias("source"),
        nonempty(field(fields, URL_FIELD)).alias("url"),
        F.array_remove(themes, "").alias("themes"),
        F.array_remove(entry_names(field(fields, NAMES_FIELD)), "").alias("names"),
    )
    # A generator of one row: filters on its columns don't parse the line again.
    parsed = with_fields(lines_of_files(lines, published).select("file_name", "line_no", "line")).select("file_name", "line_no", F.inline(F.array(record)))
    usable = parsed.where((F.col("record_id") != "") & F.col("event_time").isNotNull())
    dated = usable.join(published, "file_name").withColumn("day", F.to_date("event_time"))
    return dated.select(*CLEAN_COLUMNS, "published_at", "line_no", "day")


def newest_versions(records: DataFrame) -> DataFrame:
    """One row per record_id: the one published last, then of the greatest file name and line."""
    newest = records.groupBy("record_id").agg(F.max_by(F.struct(*records.columns), F.struct(*_VERSION)).alias("r"))
    return newest.select("r.*")


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` wrote to ``path``."""
    try:
        return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:  # the first batch
        return spark.createDataFrame([], schema)


def _stored(spark: SparkSession, out_dir: str, days: dict) -> DataFrame:
    """The table's rows of ``days``, each with the batch that wrote it."""
    if not days:
        return spark.createDataFrame([], TABLE_SCHEMA)
    folders = [f"{out_dir}/days/batch_id={batch}/day={day}" for day, batch in days.items()]
    return spark.read.schema(TABLE_SCHEMA).option("basePath", f"{out_dir}/days").parquet(*folders).select(*CLEAN_COLUMNS, "published_at", "line_no", "day")


def _contents(spark: SparkSession, out_dir: str, batch_id: int) -> dict:
    """Day to batch, as the last batch before ``batch_id`` left the table: one entry per day."""
    written = _earlier(spark, f"{out_dir}/contents", _CONTENTS_SCHEMA, batch_id)
    last = written.agg(F.max("batch_id")).first()[0]
    return {} if last is None else {r.day: r.written_by for r in written.where(F.col("batch_id") == last).collect()}


def merge_files(spark: SparkSession, lines: DataFrame, listed: DataFrame, out_dir: str, batch_id: int) -> None:
    """Take the files of ``listed`` (path, published_at) that no earlier batch took into the table.

    A stored record gives way to a newer version, also if that is of another day.
    """
    taken = _earlier(spark, f"{out_dir}/files", _FILES_SCHEMA, batch_id)
    files = listed.groupBy(file_name_of(F.col("path")).alias("file_name")).agg(F.min("published_at").alias("published_at"))
    files_path = f"{out_dir}/files/batch_id={batch_id}"
    files.join(taken, "file_name", "left_anti").write.mode("overwrite").parquet(files_path)
    files = spark.read.schema("file_name string, published_at timestamp").parquet(files_path)

    added_path = f"{out_dir}/added/batch_id={batch_id}"
    newest_versions(clean_records(lines, files)).write.mode("overwrite").parquet(added_path)
    added = spark.read.schema(TABLE_SCHEMA).parquet(added_path)

    contents = _contents(spark, out_dir, batch_id)
    replaced = _stored(spark, out_dir, contents).join(added.select("record_id"), "record_id", "left_semi")
    touched = {r.day for r in added.select("day").union(replaced.select("day")).distinct().collect()}  # one entry per day
    kept = _stored(spark, out_dir, {day: batch for day, batch in contents.items() if day in touched})
    # Rebalancing makes files of even size and splits a day that is much larger than the rest.
    merged = newest_versions(kept.unionByName(added)).hint("rebalance", "day")
    merged.write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/days/batch_id={batch_id}")

    rows = [(day, batch) for day, batch in contents.items() if day not in touched]
    if touched:
        written = spark.read.schema(TABLE_SCHEMA).parquet(f"{out_dir}/days/batch_id={batch_id}").select("day").distinct()
        rows += [(r.day, batch_id) for r in written.collect()]
    spark.createDataFrame(rows, "day date, written_by bigint").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/contents/batch_id={batch_id}")


def run_record_table(spark: SparkSession, index_source: str, lines: DataFrame, out_dir: str) -> None:
    """Follow the feed's file list and keep the table in ``out_dir`` up to date.

    ``index_source`` is a folder of file-list rows that grows as files are
    published, also ones of old slots; ``lines`` holds the lines of all files.
    Calling again takes what has been published since, and changes nothing if
    that is nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        listed_path = f"{out_dir}/listed/batch_id={batch_id}"
        batch.select("path", "published_at").write.mode("overwrite").parquet(listed_path)
        listed = spark.read.schema("path string, published_at timestamp").parquet(listed_path)
        merge_files(spark, lines, listed, out_dir, batch_id)

    query = (
        spark.readStream.schema(INDEX_SCHEMA)
        .parquet(index_source)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/records")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_record_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as the last finished batch left it, with ``CLEAN_COLUMNS``."""
    return _stored(spark, out_dir, _contents(spark, out_dir, 1 << 62)).select(*CLEAN_COLUMNS)
