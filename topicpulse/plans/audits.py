"""Audit jobs over the feed's lines, file list and record topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.operators import audits
from topicpulse.plans.scans import read_segment_index
from topicpulse.plans.sql_lines import DECODED_LINES, RECORDS, TYPED_TIME, topics_sql, utf8_replacing_sql
from topicpulse.plans.saved import USABLE_REPORTS
from topicpulse.session import prepare, run_dir
from topicpulse.sources import reports
from topicpulse.sources.segments import read_lines, rejected_lines
from topicpulse.sources.topics import RECORD_TOPIC, read_topic


def rejected_input_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(source, reason, file_name, line_no, tick, content)`` of all input that can't be used.

    Covers segment lines, saved reports and viewer messages. The rows are written
    to ``out_dir`` (a fresh shared folder if not given) as a quarantine table.
    """
    prepare(spark)
    segment = rejected_lines(read_lines(spark, data_dir)).select(
        F.lit("segment").alias("source"), "reason", "file_name", "line_no", F.col("value").alias("content")
    )
    saved_lines = reports.checked_reports(reports.read_daily_reports(spark, data_dir)).where("NOT usable")
    report = saved_lines.select(F.lit("report").alias("source"), F.lit("format").alias("reason"), F.col("line").alias("content"))
    _, payloads = reports.parse_update_messages(reports.read_update_messages(spark, data_dir))
    viewer = payloads.select(
        F.lit("viewer").alias("source"), F.lit("format").alias("reason"), "tick", F.col("payload").alias("content")
    )
    rejected = segment.unionByName(report, allowMissingColumns=True).unionByName(viewer, allowMissingColumns=True)
    path = out_dir or run_dir(spark, "rejected-input")
    rejected.select("source", "reason", "file_name", "line_no", "tick", "content").write.parquet(path)
    return spark.read.parquet(path)


def raw_typed_day_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose raw and typed day disagree."""
    prepare(spark)
    return audits.raw_typed_day_mismatch(read_lines(spark, data_dir))


def scan_agreement_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: records and mentions under both readings."""
    prepare(spark)
    return audits.scan_agreement(read_lines(spark, data_dir))


def repeated_record_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeated within a file."""
    prepare(spark)
    return audits.repeated_lines(read_lines(spark, data_dir))


def late_record_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: records from earlier slots and the largest lateness."""
    prepare(spark)
    return audits.late_record_profile(read_lines(spark, data_dir))


def segment_coverage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: listed, list position, lateness, line count, out of order."""
    prepare(spark)
    return audits.segment_coverage(read_segment_index(spark, data_dir), read_lines(spark, data_dir))


def replayed_record_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record messages sent more than once."""
    prepare(spark)
    return audits.replayed_messages(read_topic(spark, data_dir, RECORD_TOPIC))


def last_published_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, the key of the newest record message."""
    prepare(spark)
    return audits.last_published_keys(read_topic(spark, data_dir, RECORD_TOPIC))


# Reference SQL (DuckDB over the input tables) for the jobs above.

RAW_TYPED_DAY_MISMATCH_SQL = f"""WITH {DECODED_LINES},
both_days AS (
    SELECT file_name, line_no, fields[2] AS raw_time,
           CASE WHEN length(fields[2]) >= 8 THEN
                substr(fields[2], 1, 4) || '-' || substr(fields[2], 5, 2) || '-' || substr(fields[2], 7, 2) END AS raw_day,
           CAST({TYPED_TIME} AS DATE) AS typed_day
    FROM decoded WHERE len(fields) >= 24 AND fields[24] <> ''
)
SELECT * FROM both_days
WHERE (raw_day IS NULL) <> (typed_day IS NULL)
   OR (raw_day IS NOT NULL AND typed_day IS NOT NULL AND raw_day <> strftime(typed_day, '%Y-%m-%d'))"""

SCAN_AGREEMENT_CHECK_SQL = f"""WITH {DECODED_LINES},
flags AS (
    SELECT file_name,
           len(fields) >= 24 AND fields[24] <> '' AS has_names,
           length(fields[2]) >= 8 AS raw_time_ok,
           ({TYPED_TIME}) IS NOT NULL AS typed_time_ok,
           CASE WHEN len(fields) >= 24 AND fields[24] <> '' THEN len({topics_sql('fields[24]')}) ELSE 0 END AS n
    FROM decoded
)
SELECT file_name,
       count_if(has_names AND raw_time_ok)::BIGINT AS raw_records,
       count_if(has_names AND typed_time_ok)::BIGINT AS typed_records,
       coalesce(sum(CASE WHEN has_names AND raw_time_ok THEN n ELSE 0 END), 0)::BIGINT AS raw_mentions,
       coalesce(sum(CASE WHEN has_names AND typed_time_ok THEN n ELSE 0 END), 0)::BIGINT AS typed_mentions
FROM flags GROUP BY file_name"""

REPEATED_RECORD_LINES_SQL = f"""WITH grouped AS (
    SELECT file_name, line, count(*)::BIGINT AS copies, min(line_no) AS first_line_no
    FROM gkg_lines GROUP BY file_name, line HAVING count(*) >= 2
),
decoded AS (SELECT *, {utf8_replacing_sql('line')} AS value FROM grouped)
SELECT file_name, split_part(value, chr(9), 1) AS record_id, copies, first_line_no
FROM decoded WHERE regexp_replace(value, '[ \\t\\n\\r\\f\\x0B]+', '', 'g') <> ''"""

LATE_RECORD_PROFILE_SQL = f"""WITH {RECORDS},
slotted AS (SELECT *, strptime(substr(file_name, 1, 14), '%Y%m%d%H%M%S') AS slot FROM records)
SELECT file_name, count(*)::BIGINT AS records, count_if(ts < slot)::BIGINT AS late_records,
       greatest(epoch(min(slot)) - epoch(min(ts)), 0)::BIGINT AS max_lateness_seconds
FROM slotted GROUP BY file_name"""

SEGMENT_COVERAGE_REPORT_SQL = """WITH listed AS (
    SELECT strptime(substr(regexp_extract(path, '([^/]*)$', 1), 1, 14), '%Y%m%d%H%M%S') AS slot,
           min(position) AS list_position, arg_min(published_at, position) AS published_at
    FROM segment_index GROUP BY 1
),
sizes AS (
    SELECT strptime(substr(file_name, 1, 14), '%Y%m%d%H%M%S') AS slot, count(*)::BIGINT AS lines
    FROM gkg_lines GROUP BY 1
),
bounds AS (SELECT min(slot) AS lo, max(slot) AS hi FROM (SELECT slot FROM listed UNION ALL SELECT slot FROM sizes)),
span AS (SELECT unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS slot FROM bounds),
joined AS (
    SELECT s.slot, l.list_position, l.published_at, coalesce(z.lines, 0)::BIGINT AS lines
    FROM span s LEFT JOIN listed l ON l.slot = s.slot LEFT JOIN sizes z ON z.slot = s.slot
)
SELECT slot, list_position IS NOT NULL AS listed, list_position::BIGINT AS list_position,
       (epoch(published_at) - epoch(slot + INTERVAL 15 MINUTE))::BIGINT AS lateness_seconds, lines,
       coalesce(max(list_position) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > list_position, false) AS out_of_order
FROM joined"""

REPLAYED_RECORD_MESSAGES_SQL = f"""SELECT {utf8_replacing_sql('key')} AS key, timestamp AS ts, count(*)::BIGINT AS copies,
       arg_min("offset", (partition, "offset")) AS first_offset, list_sort(list(DISTINCT partition)) AS partitions
FROM record_topic GROUP BY key, value, timestamp HAVING count(*) >= 2"""

LAST_PUBLISHED_KEYS_SQL = f"""SELECT partition, {utf8_replacing_sql('arg_max(key, "offset")')} AS key
FROM record_topic GROUP BY partition
UNION ALL
SELECT 0, '20150218230000-0' WHERE NOT EXISTS (SELECT 1 FROM record_topic)"""

REJECTED_INPUT_REPORT_SQL = f"""WITH {DECODED_LINES},
{USABLE_REPORTS},
payloads AS (
    SELECT tick, payload, CASE WHEN json_type(j) = 'OBJECT' THEN json_array(j) WHEN json_type(j) = 'ARRAY' THEN j END AS items
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS j FROM update_messages)
)
SELECT 'segment' AS source, CASE WHEN len(fields) < 24 THEN 'fields' ELSE 'time' END AS reason,
       file_name, line_no, NULL AS tick, value AS content
FROM decoded WHERE value <> '' AND (len(fields) < 24 OR {TYPED_TIME} IS NULL)
UNION ALL
SELECT 'report', 'format', NULL, NULL, NULL, line FROM daily_reports
WHERE line IS NULL OR line NOT IN (SELECT line FROM usable)
UNION ALL
SELECT 'viewer', 'format', NULL, NULL, tick, payload FROM payloads
WHERE items IS NULL OR EXISTS (
    SELECT 1 FROM (SELECT unnest(json_extract(items, '$[*]')) AS item)
    WHERE json_type(item) <> 'OBJECT' OR json_type(item, '$.name') IS DISTINCT FROM 'VARCHAR'
       OR coalesce(json_type(item, '$.count'), '') NOT IN ('BIGINT', 'UBIGINT')
)"""
