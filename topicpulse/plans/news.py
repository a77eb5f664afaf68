"""Jobs that explain the counts: themes of the top names, sources that break the news, stories told by many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.operators import news, stories
from topicpulse.plans.sql_lines import DECODED_LINES, TYPED_TIME, topics_sql
from topicpulse.session import prepare, staged
from topicpulse.sources.segments import read_lines


def top_topic_themes_job(spark: SparkSession, data_dir: str, k: int = 10, n: int = 3) -> DataFrame:
    """``(day, topic, theme, records, excess, rank)``: why a name is among the day's top ten."""
    prepare(spark)
    return news.top_topic_themes(read_lines(spark, data_dir), k, n)


def news_breaking_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(source, stories, firsts, mean_delay_seconds)``: who is first with a story, and who follows."""
    prepare(spark)
    return news.breaking_sources(staged(spark, news.source_times(read_lines(spark, data_dir)), "source-times"))


def same_story_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, line_no, day, story_file_name, story_line_no, records, sources)``: records grouped by story."""
    prepare(spark)
    return stories.same_story_records(read_lines(spark, data_dir))


# Reference SQL (DuckDB over the input tables).

_NEWS_RECORDS = f"""{DECODED_LINES},
news AS (
    SELECT file_name, line_no, ts, CAST(ts AS DATE) AS day, fields[4] AS source, {topics_sql('fields[24]')} AS topics,
           list_distinct(list_filter(string_split(fields[8], ';'), lambda t: t <> '')) AS themes
    FROM (SELECT *, {TYPED_TIME} AS ts FROM decoded)
    WHERE len(fields) >= 24 AND fields[24] <> '' AND ts IS NOT NULL
)"""

TOP_TOPIC_THEMES_SQL = f"""WITH {_NEWS_RECORDS},
mentions AS (SELECT day, themes, unnest(topics) AS topic FROM news),
top AS (
    SELECT day, topic, n FROM (
        SELECT day, topic, count(*) AS n, rank() OVER (PARTITION BY day ORDER BY count(*) DESC) AS place
        FROM mentions GROUP BY day, topic
    ) WHERE place <= 10
),
pairs AS (
    SELECT day, topic, topic_records, theme, count(*) AS records
    FROM (SELECT m.day, m.topic, t.n AS topic_records, unnest(m.themes) AS theme
          FROM mentions m JOIN top t ON t.day = m.day AND t.topic = m.topic)
    GROUP BY ALL
),
per_theme AS (SELECT day, theme, count(*) AS n FROM (SELECT day, unnest(themes) AS theme FROM news) GROUP BY ALL),
per_day AS (SELECT day, count(*) AS n FROM news GROUP BY day),
compared AS (
    SELECT p.*, p.records / p.topic_records - h.n / d.n AS excess,
           p.records::HUGEINT * d.n - h.n::HUGEINT * p.topic_records AS gain
    FROM pairs p JOIN per_theme h ON h.day = p.day AND h.theme = p.theme JOIN per_day d ON d.day = p.day
)
SELECT day, topic, theme, records::BIGINT AS records, excess, rank::INT AS rank
FROM (SELECT *, rank() OVER (PARTITION BY day, topic ORDER BY gain DESC) AS rank FROM compared)
WHERE gain > 0 AND rank <= 3"""

NEWS_BREAKING_SOURCES_SQL = f"""WITH {_NEWS_RECORDS},
mentions AS (
    SELECT name, source, epoch(ts)::BIGINT AS sec FROM (SELECT ts, source, unnest(topics) AS name FROM news WHERE source <> '')
    WHERE name <> ''
),
steps AS (SELECT *, sec - lag(sec) OVER (PARTITION BY name ORDER BY sec) AS gap FROM mentions),
stories AS (
    SELECT *, sum(CASE WHEN gap > 86400 THEN 1 ELSE 0 END) OVER (PARTITION BY name ORDER BY sec) AS story FROM steps
),
parts AS (SELECT name, story, source, min(sec) AS first FROM stories GROUP BY ALL),
whole AS (SELECT name, story, min(first) AS start FROM parts GROUP BY ALL HAVING count(*) >= 2)
SELECT source, count(*)::BIGINT AS stories, count(*) FILTER (first = start)::BIGINT AS firsts,
       avg(first - start) AS mean_delay_seconds
FROM parts JOIN whole USING (name, story) GROUP BY source"""

SAME_STORY_RECORDS_SQL = f"""WITH RECURSIVE {_NEWS_RECORDS},
named AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS id, file_name, line_no, day, source,
           list_filter(topics, lambda t: t <> '') AS names
    FROM news
),
links AS (
    SELECT a.id AS a, b.id AS b FROM named a JOIN named b ON a.day = b.day AND a.id <> b.id
    WHERE len(list_intersect(a.names, b.names)) >= 3
      AND 3 * len(list_intersect(a.names, b.names)) >= len(a.names) + len(b.names)
),
reached(id, other) AS (
    SELECT a, a FROM links UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
),
told AS (SELECT id, min(other) AS story FROM reached GROUP BY id),
sizes AS (
    SELECT story, count(*)::BIGINT AS records, count(DISTINCT nullif(source, ''))::BIGINT AS sources
    FROM told JOIN named USING (id) GROUP BY story
)
SELECT n.file_name, n.line_no, n.day, f.file_name AS story_file_name, f.line_no AS story_line_no, records, sources
FROM told t JOIN named n ON n.id = t.id JOIN named f ON f.id = t.story JOIN sizes s ON s.story = t.story"""
