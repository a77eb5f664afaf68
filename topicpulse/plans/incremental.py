"""Daily results kept up to date as segment files are published."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicpulse.operators import daily
from topicpulse.operators.mentions import typed_record_topics
from topicpulse.plans.scans import read_segment_index
from topicpulse.plans.sql_lines import RECORDS
from topicpulse.session import prepare, run_dir
from topicpulse.sinks.reports import daily_json_lines, write_lines
from topicpulse.sources.segments import file_name_of, lines_of_files, read_lines

_RUNS_SCHEMA = "run_date date, folder string"
_COUNT_SCHEMA = "day date, topic string, count bigint"
_RESULT_SCHEMA = "run_date date, day date, topic string, count bigint, rank int"


def _finished_runs(spark: SparkSession, out_dir: str) -> dict[dt.date, str]:
    """Folder of each finished run by its date: one row per day of publishing."""
    runs = f"{out_dir}/runs"
    spark.createDataFrame([], _RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(runs)
    return {r.run_date: r.folder for r in spark.read.schema(_RUNS_SCHEMA).parquet(runs).collect()}


def files_by_run(index: DataFrame) -> DataFrame:
    """``(file_name, run_date)``: the UTC date on which each file was first published."""
    return index.groupBy(file_name_of(F.col("path")).alias("file_name")).agg(F.to_date(F.min("published_at")).alias("run_date"))


def update_daily_results(
    spark: SparkSession, lines: DataFrame, index: DataFrame, out_dir: str, run_date: dt.date, k: int = 10
) -> None:
    """Add the files first published on ``run_date`` and reissue the days whose top k changed.

    Runs go in order of their dates. Each reads only its own files and keeps
    their counts by day; a day's totals are the sum over the runs that had
    records of it. A run counts once it stands in ``out_dir/runs``, so one that
    broke off is done anew, and repeating a finished one does nothing.

    Counts only grow, so a day's result changed exactly if a topic of the new
    result gained records in this run.
    """
    finished = _finished_runs(spark, out_dir)
    if run_date in finished:
        return
    folder = f"{out_dir}/run-{run_date}-{uuid.uuid4().hex}"
    files = files_by_run(index).where(F.col("run_date") == F.lit(run_date)).select("file_name")
    counts = daily.daily_topic_counts(typed_record_topics(lines_of_files(lines, files)))
    counts.write.parquet(f"{folder}/counts")
    added = spark.read.schema(_COUNT_SCHEMA).parquet(f"{folder}/counts")
    known = added.select("day", "topic", "count", F.col("count").alias("added"))
    if finished:
        earlier = spark.read.schema(_COUNT_SCHEMA).parquet(*[f"{path}/counts" for path in finished.values()])
        touched = earlier.join(added.select("day").distinct(), "day", "left_semi")
        known = known.unionByName(touched.select("day", "topic", "count", F.lit(0).cast("bigint").alias("added")))
    totals = known.groupBy("day", "topic").agg(F.sum("count").alias("count"), F.sum("added").alias("added"))
    gained = F.max("added").over(Window.partitionBy("day"))
    top = daily.top_topics_with_ties(totals, k).withColumn("gained", gained).where(F.col("gained") > 0)
    top.select(F.lit(run_date).alias("run_date"), "day", "topic", "count", "rank").write.parquet(f"{folder}/results")
    results = spark.read.schema(_RESULT_SCHEMA).parquet(f"{folder}/results")
    write_lines(daily_json_lines(daily.nest_results(results)), f"{folder}/json")
    spark.createDataFrame([(run_date, folder)], _RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/runs")


def reissued_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(run_date, day, topic, count, rank)`` of every finished run."""
    folders = _finished_runs(spark, out_dir).values()
    if not folders:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    return spark.read.schema(_RESULT_SCHEMA).parquet(*[f"{path}/results" for path in folders])


def incremental_daily_results_job(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """``(run_date, day, topic, count, rank)``: what each day's run reissued.

    Does one run per date in the file list, leaving out those that ``out_dir``
    (a fresh shared folder if not given) already holds.
    """
    prepare(spark)
    out = out_dir or run_dir(spark, "incremental_daily_results")
    lines, index = read_lines(spark, data_dir), read_segment_index(spark, data_dir)
    dates = files_by_run(index).select("run_date").where(F.col("run_date").isNotNull()).distinct().orderBy("run_date").collect()
    for row in dates:
        update_daily_results(spark, lines, index, out, row.run_date, k)
    return reissued_results(spark, out)


# Reference SQL (DuckDB over the input tables): every run's result from scratch.

INCREMENTAL_DAILY_RESULTS_SQL = f"""WITH {RECORDS},
files AS (
    SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, min(published_at)::DATE AS run_date FROM segment_index GROUP BY 1
),
counts AS (
    SELECT run_date, day, topic, count(*) AS n
    FROM (SELECT f.run_date, r.day, unnest(r.topics) AS topic FROM records r JOIN files f ON f.file_name = r.file_name)
    GROUP BY ALL
),
runs AS (SELECT DISTINCT run_date FROM files WHERE run_date IS NOT NULL),
totals AS (
    SELECT u.run_date, c.day, c.topic, sum(c.n)::BIGINT AS count
    FROM runs u JOIN counts c ON c.run_date <= u.run_date GROUP BY ALL
),
ranked AS (SELECT *, (rank() OVER (PARTITION BY run_date, day ORDER BY count DESC))::INT AS rank FROM totals),
results AS (
    SELECT run_date, day, list(struct_pack(topic := topic, count := count, rank := rank) ORDER BY topic) AS result
    FROM ranked WHERE rank <= 10 GROUP BY ALL
),
changed AS (
    SELECT *, lag(result) OVER (PARTITION BY day ORDER BY run_date) AS before FROM results
)
SELECT run_date, day, r.topic AS topic, r.count AS count, r.rank AS rank
FROM (SELECT run_date, day, unnest(result) AS r FROM changed WHERE before IS DISTINCT FROM result)"""
