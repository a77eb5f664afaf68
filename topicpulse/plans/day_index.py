"""Which segment files hold records of which day."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators import daily
from topicpulse.operators.mentions import typed_record_topics
from topicpulse.plans.scans import read_segment_index
from topicpulse.plans.sql_lines import RECORDS
from topicpulse.session import prepare, run_dir
from topicpulse.sources.segments import file_name_of, lines_of_files, read_lines, time_and_names

_SCHEMA = "file_name string, day date, records bigint, first_time timestamp, last_time timestamp"


def _entries(spark: SparkSession, index_dir: str) -> DataFrame:
    """The index with a row without a day for each file that holds no record."""
    try:
        return spark.read.schema(_SCHEMA).parquet(index_dir)
    except AnalysisException:  # nothing has been indexed yet
        return spark.createDataFrame([], _SCHEMA)


def update_day_index(spark: SparkSession, lines: DataFrame, files: DataFrame, index_dir: str) -> None:
    """Add the files of ``files`` (file_name) that the index doesn't know; only these are read.

    One write adds them all, so a run that broke off has added nothing.
    """
    known = _entries(spark, index_dir).select("file_name")
    new = files.select("file_name").distinct().join(known, "file_name", "left_anti")
    if new.isEmpty():
        return
    records = time_and_names(lines_of_files(lines, new)).where("DATE is not null and AllNames is not null")
    days = records.groupBy("file_name", F.to_date("DATE").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.min("DATE").alias("first_time"), F.max("DATE").alias("last_time")
    )
    new.join(days, "file_name", "left").select("file_name", "day", "records", "first_time", "last_time").write.mode("append").parquet(index_dir)


def read_day_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """``(day, file_name, records, first_time, last_time)``."""
    return _entries(spark, index_dir).where("day is not null").select("day", "file_name", "records", "first_time", "last_time")


def top_topics_of_day(lines: DataFrame, day_index: DataFrame, day: dt.date, k: int = 10) -> DataFrame:
    """``(day, topic, count, rank)`` of one day, from the files indexed for it alone."""
    files = day_index.where(F.col("day") == F.lit(day)).select("file_name")
    records = typed_record_topics(lines_of_files(lines, files)).where(F.col("day") == F.lit(day))
    return daily.top_topics_with_ties(daily.daily_topic_counts(records), k)


def segment_day_index_job(spark: SparkSession, data_dir: str, day: str = "2015-02-24", out_dir: str | None = None) -> DataFrame:
    """``(day, file_name, records, first_time, last_time)`` over all listed files.

    With the same ``out_dir`` only files listed since the last run are read.
    The top ten of ``day`` from its files go to ``out_dir/top/<day>``.
    """
    prepare(spark)
    out = out_dir or run_dir(spark, "segment_day_index")
    lines = read_lines(spark, data_dir)
    listed = read_segment_index(spark, data_dir).select(file_name_of(F.col("path")).alias("file_name"))
    update_day_index(spark, lines, listed, f"{out}/index")
    index = read_day_index(spark, f"{out}/index")
    top_topics_of_day(lines, index, dt.date.fromisoformat(day)).write.mode("overwrite").parquet(f"{out}/top/{day}")
    return index


# Reference SQL (DuckDB over the input tables).

SEGMENT_DAY_INDEX_SQL = f"""WITH {RECORDS}
SELECT day, file_name, count(*) AS records, min(ts) AS first_time, max(ts) AS last_time
FROM records WHERE file_name IN (SELECT regexp_extract(path, '([^/]*)$', 1) FROM segment_index)
GROUP BY ALL"""
