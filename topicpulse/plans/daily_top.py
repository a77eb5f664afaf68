"""The daily top-topics jobs: which names did the most records mention each day?

``daily_top_topics_job`` is the flagship: typed reading of a slot range,
records with a valid time and names, per-day counts, rank with ties kept,
and one JSON line per day. Two variants follow the other published forms:
an untyped reading that cuts ties by name, and a text report without the
empty name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators import daily
from topicpulse.operators.mentions import raw_record_topics, typed_record_topics
from topicpulse.plans.sql_lines import DECODED_LINES, MENTIONS, topics_sql
from topicpulse.session import prepare, run_dir
from topicpulse.sinks.reports import (
    daily_json_lines,
    daily_text_lines,
    read_daily_json,
    write_daily_json_arrays,
    write_lines,
)
from topicpulse.sources.segments import read_lines, segment_range


def daily_top_topics(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(day, topic, count, rank)``: each day's topics with rank <= k."""
    return daily.top_topics_with_ties(daily.daily_topic_counts(typed_record_topics(lines)), k)


def daily_top_results(top: DataFrame) -> DataFrame:
    """``(day, result)`` nested from ranked rows."""
    return daily.nest_results(top)


def daily_top_topics_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    first: str | None = None,
    last: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Flagship: per day, the names mentioned by the most records, ties kept.

    Files are chosen by slot from their names (all by default, or
    ``first``..``last`` as ``yyyy-MM-dd HH:mm``), read with the fixed
    record schema, and the results are written as one JSON line per day to
    ``out_dir/json`` (``out_dir`` is a fresh folder under the shared folder
    by default). The ranked rows are written once to ``out_dir/ranked``, the
    JSON lines are nested from that small table, and the ranked table is
    returned as ``(day, topic, count, rank)``.
    """
    prepare(spark)
    lines = read_lines(spark, data_dir)
    if first is not None or last is not None:
        lines = segment_range(lines, first=first or "2015-02-18 23:00", last=last, preset=None)
    out = out_dir or run_dir(spark, "daily_top_topics")
    daily_top_topics(lines, k).write.parquet(f"{out}/ranked")
    top = spark.read.parquet(f"{out}/ranked")
    write_lines(daily_json_lines(daily_top_results(top)), f"{out}/json")
    return top


def single_day_top_topics_job(spark: SparkSession, data_dir: str, day: str = "2015-02-24", k: int = 10) -> DataFrame:
    """The flagship's rows for one day, whichever file its records sit in."""
    prepare(spark)
    records = typed_record_topics(read_lines(spark, data_dir)).where(F.col("day") == F.lit(day).cast("date"))
    return daily.top_topics_with_ties(daily.daily_topic_counts(records), k)


def daily_top_topics_raw_exact_job(
    spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Untyped reading: exactly k topics per day, ties cut by name.

    The day is the text of the time field's first 8 digits, unvalidated.
    Writes JSON lines in the flagship's format; returns
    ``(day, topic, count, position)`` with ``day`` as text.
    """
    prepare(spark)
    counts = daily.daily_topic_counts(raw_record_topics(read_lines(spark, data_dir)))
    out = out_dir or run_dir(spark, "daily_top_topics_raw_exact")
    daily.top_topics_exact(counts, k).write.parquet(f"{out}/ranked")
    top = spark.read.parquet(f"{out}/ranked")
    nested = daily.nest_results(top)
    json_lines = nested.select(
        F.to_json(F.struct(F.col("day").alias("data"), F.col("result").alias("result"))).alias("value")
    )
    write_lines(json_lines, f"{out}/json")
    return top


def daily_top_topics_nonempty_text_job(
    spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Typed reading without the empty name: ``(day, report)`` text lines.

    Each day's first k non-empty topics by count, then name, as
    ``(yyyy-MM-dd,(A,5), (B,4))``, written as a text folder.
    """
    prepare(spark)
    counts = daily.daily_topic_counts(typed_record_topics(read_lines(spark, data_dir)))
    top = daily.top_topics_exact(counts, k, drop_empty=True)
    out = out_dir or run_dir(spark, "daily_top_topics_nonempty_text")
    daily_text_lines(daily.nest_results(top)).write.parquet(f"{out}/reports")
    report = spark.read.parquet(f"{out}/reports")
    write_lines(report, f"{out}/text", column="report")
    return report


def daily_results_round_trip_job(
    spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Write the flagship's results as JSON lines and read them back.

    The results are saved once as Parquet, then written both as JSON lines
    (``out_dir/lines``) and as monthly JSON arrays (``out_dir/arrays``).
    Both are read back: returns ``(day, result)`` of the JSON lines, and
    fails if the arrays hold anything else.
    """
    prepare(spark)
    out = out_dir or run_dir(spark, "daily_results")
    daily_top_results(daily_top_topics(read_lines(spark, data_dir), k)).write.parquet(f"{out}/results")
    results = spark.read.parquet(f"{out}/results")
    write_lines(daily_json_lines(results), f"{out}/lines")
    write_daily_json_arrays(results, f"{out}/arrays")
    lines, arrays = read_daily_json(spark, f"{out}/lines"), read_daily_results_arrays(spark, out)
    if lines.exceptAll(arrays).union(arrays.exceptAll(lines)).head(1):
        raise ValueError(f"the JSON lines and arrays under {out} differ")
    return lines


def read_daily_results_arrays(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(day, result)`` read back from the array files of a round trip."""
    return read_daily_json(spark, f"{out_dir}/arrays", multiline=True)


# Reference SQL (DuckDB over the input tables) for the jobs above.

_COUNTS = f"""{MENTIONS},
counts AS (SELECT day, topic, count(*)::BIGINT AS count FROM mentions GROUP BY day, topic)"""

DAILY_TOP_TOPICS_SQL = f"""WITH {_COUNTS}
SELECT day, topic, count, rank FROM (
    SELECT *, (rank() OVER (PARTITION BY day ORDER BY count DESC))::INT AS rank FROM counts
) WHERE rank <= 10"""

SINGLE_DAY_TOP_TOPICS_SQL = f"""WITH {_COUNTS}
SELECT day, topic, count, rank FROM (
    SELECT *, (rank() OVER (PARTITION BY day ORDER BY count DESC))::INT AS rank FROM counts
    WHERE day = DATE '2015-02-24'
) WHERE rank <= 10"""

DAILY_RESULTS_ROUND_TRIP_SQL = f"""WITH {_COUNTS},
ranked AS (SELECT *, rank() OVER (PARTITION BY day ORDER BY count DESC) AS rank FROM counts)
SELECT day, list(struct_pack(topic := topic, count := count) ORDER BY count DESC, topic) AS result
FROM ranked WHERE rank <= 10 GROUP BY day"""

DAILY_TOP_TOPICS_RAW_EXACT_SQL = f"""WITH {DECODED_LINES},
raw AS (
    SELECT substr(fields[2], 1, 4) || '-' || substr(fields[2], 5, 2) || '-' || substr(fields[2], 7, 2) AS day,
           {topics_sql('fields[24]')} AS topics
    FROM decoded WHERE len(fields) >= 24 AND fields[24] <> '' AND length(fields[2]) >= 8
),
counts AS (SELECT day, topic, count(*)::BIGINT AS count FROM (SELECT day, unnest(topics) AS topic FROM raw) GROUP BY day, topic)
SELECT day, topic, count, position FROM (
    SELECT *, (row_number() OVER (PARTITION BY day ORDER BY count DESC, topic))::INT AS position FROM counts
) WHERE position <= 10"""

DAILY_TOP_TOPICS_NONEMPTY_TEXT_SQL = f"""WITH {_COUNTS},
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, topic) AS position
        FROM counts WHERE topic <> ''
    ) WHERE position <= 10
)
SELECT day, '(' || strftime(day, '%Y-%m-%d') || ',' ||
       string_agg('(' || topic || ',' || CAST(count AS VARCHAR) || ')', ', ' ORDER BY position) || ')' AS report
FROM kept GROUP BY day"""
