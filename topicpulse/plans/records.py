"""Jobs over the mention table: counts, ranks, bags and sketches per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators import audits, daily, network, sketches
from topicpulse.operators.mentions import record_mentions, typed_record_topics
from topicpulse.plans.sql_lines import MENTIONS, RECORDS
from topicpulse.session import prepare, run_dir, staged
from topicpulse.sources.segments import read_lines


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return typed_record_topics(read_lines(spark, data_dir))


def record_mentions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the mention table ``(file_name, line_no, day, topic)``.

    It is written as Parquet partitioned by day, so later jobs over a few
    days read only their folders; the written table is returned.
    """
    prepare(spark)
    path = out_dir or run_dir(spark, "record_mentions")
    record_mentions(read_lines(spark, data_dir)).write.partitionBy("day").parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "day", "topic")


def daily_topic_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, topic, count)``: records of each day mentioning each topic."""
    return daily.daily_topic_counts(_records(spark, data_dir))


def ranked_daily_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, topic, count, rank)`` for every topic of every day."""
    return daily.rank_topics(daily.daily_topic_counts(_records(spark, data_dir)))


def daily_mention_bag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, topics)``: a day's topics, one per mentioning record, sorted."""
    return daily.daily_mention_bag(_records(spark, data_dir))


def daily_distinct_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, records, mentions, distinct_topics)``."""
    return daily.daily_distinct_topics(_records(spark, data_dir))


def approx_daily_distinct_topics_job(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """``(day, distinct_topics_estimate)`` from one HyperLogLog++ sketch per day."""
    return daily.approx_daily_distinct_topics(_records(spark, data_dir), relative_error)


def approx_daily_heavy_topics_job(spark: SparkSession, data_dir: str, k: int = 10, eps: float = 0.001) -> DataFrame:
    """``(day, topic, count_estimate)``: each day's heavy topics, bounded memory."""
    return sketches.daily_heavy_topics(_records(spark, data_dir), k=k, eps=eps)


def period_top_topics_job(
    spark: SparkSession, data_dir: str, days: int = 7, k: int = 10, eps: float = 0.001, out_dir: str | None = None
) -> DataFrame:
    """``(last_day, topic, count_estimate)``: the top names of the week that ends with each day.

    The records are only read to write one small summary per day to
    ``out_dir``; every period is answered from these.
    """
    path = out_dir or run_dir(spark, "daily_summaries")
    sketches.daily_summaries(_records(spark, data_dir), eps).write.parquet(path)
    return sketches.heavy_topics(sketches.period_summaries(spark.read.parquet(path), days, eps), "last_day", k, eps)


def emerging_topics_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(day, topic, count, previous_count, rise, rank)``: what is new each day."""
    per_topic = staged(spark, daily.topic_and_record_counts(_records(spark, data_dir)), "topic-counts")
    return daily.emerging_topics(per_topic, k)


def name_network_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(name, partners, score)``: the names that link the news."""
    links = staged(spark, network.name_links(_records(spark, data_dir)), "name-links")
    return network.network_scores(spark, links)


def name_case_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(lowered, spellings, records)``: spellings the stream would merge."""
    prepare(spark)
    return audits.name_case_variants(read_lines(spark, data_dir))


# Reference SQL (DuckDB over the input tables) for the jobs above.

RECORD_MENTIONS_SQL = f"""WITH {MENTIONS}
SELECT file_name, line_no, day, topic FROM mentions"""

DAILY_TOPIC_COUNTS_SQL = f"""WITH {MENTIONS}
SELECT day, topic, count(*)::BIGINT AS count FROM mentions GROUP BY day, topic"""

RANKED_DAILY_TOPICS_SQL = f"""WITH {MENTIONS},
counts AS (SELECT day, topic, count(*)::BIGINT AS count FROM mentions GROUP BY day, topic)
SELECT day, topic, count, (rank() OVER (PARTITION BY day ORDER BY count DESC))::INT AS rank FROM counts"""

DAILY_MENTION_BAG_SQL = f"""WITH {MENTIONS}
SELECT day, list_sort(list(topic)) AS topics FROM mentions GROUP BY day"""

DAILY_DISTINCT_TOPICS_SQL = f"""WITH {RECORDS}
SELECT r.day, r.records, r.mentions, d.distinct_topics
FROM (SELECT day, count(*)::BIGINT AS records, sum(len(topics))::BIGINT AS mentions FROM records GROUP BY day) r
JOIN (SELECT day, count(DISTINCT t)::BIGINT AS distinct_topics
      FROM (SELECT day, unnest(topics) AS t FROM records) GROUP BY day) d ON r.day = d.day"""

EMERGING_TOPICS_SQL = f"""WITH {MENTIONS},
totals AS (SELECT day, count(*)::HUGEINT AS records FROM records GROUP BY day),
counts AS (SELECT day, topic, count(*)::BIGINT AS count FROM mentions WHERE topic <> '' GROUP BY day, topic),
compared AS (
    SELECT c.day, c.topic, c.count, coalesce(p.count, 0)::BIGINT AS previous_count, t.records, b.records AS previous_records
    FROM counts c JOIN totals t ON t.day = c.day JOIN totals b ON b.day = c.day - 1
    LEFT JOIN counts p ON p.day = c.day - 1 AND p.topic = c.topic
),
gains AS (SELECT *, count * previous_records - previous_count * records AS gain FROM compared)
SELECT day, topic, count, previous_count, count / records - previous_count / previous_records AS rise, rank
FROM (SELECT *, (rank() OVER (PARTITION BY day ORDER BY gain DESC))::INT AS rank FROM gains WHERE gain > 0)
WHERE rank <= 10"""

NAME_CASE_VARIANTS_SQL = f"""WITH {MENTIONS}
SELECT lower(topic) AS lowered, list_sort(list(DISTINCT topic)) AS spellings, count(*)::BIGINT AS records
FROM mentions GROUP BY lower(topic) HAVING count(DISTINCT topic) >= 2"""
