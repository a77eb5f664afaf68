"""Reading jobs: the segment lines in their raw, lenient and typed forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.ids import record_id_parts
from topicpulse.functions.text import field
from topicpulse.functions.times import id_minute, next_slot, parse_feed_time, slot_file_name, slot_start
from topicpulse.operators import feed
from topicpulse.plans.sql_lines import DECODED_LINES, TYPED_TIME, utf8_dropping_sql, utf8_replacing_sql
from topicpulse.schema import ID_FIELD, RECORD_COLUMNS, TIME_FIELD
from topicpulse.session import prepare, run_dir, table_path
from topicpulse.sources import segments
from topicpulse.sources.topics import decode_records
from topicpulse.streaming.feed import run_record_feed


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return segments.read_lines(spark, data_dir)


def read_segment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's file list ``(position, path, published_at)``."""
    return spark.read.parquet(table_path(data_dir, "segment_index"))


def raw_segment_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, line_no, value)``: every line decoded, nothing dropped."""
    return segments.decoded(_lines(spark, data_dir))


def lenient_utf8_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, line_no, value)`` with invalid bytes deleted."""
    return segments.lenient(_lines(spark, data_dir))


def typed_segment_scan_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every non-blank line as a typed 27-column record.

    Lines that can't serve as records are also written to ``quarantine_dir``
    (a fresh shared folder if not given) with their place and the reason.
    """
    records, unusable = segments.typed_scan(_lines(spark, data_dir))
    unusable.write.parquet(quarantine_dir or run_dir(spark, "unusable-lines"))
    return records


def valid_raw_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, line_no, record_id, raw_time, all_names)``."""
    return segments.valid_raw_records(_lines(spark, data_dir))


def segment_range_scan_job(
    spark: SparkSession, data_dir: str, first: str = segments.FIRST_SLOT, last: str | None = None, preset: str | None = "100"
) -> DataFrame:
    """Time and names of the lines of a slot range (default preset ``100``)."""
    return segments.segment_range_scan(_lines(spark, data_dir), first=first, last=last, preset=preset)


def first_segments_scan_job(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """``(position, file_name, line_no, value)`` of the first n listed files."""
    lines = _lines(spark, data_dir)
    return segments.first_segments(read_segment_index(spark, data_dir), lines, n)


def recent_segments_scan_job(
    spark: SparkSession, data_dir: str, as_of: str = "2015-02-19 00:07", window_minutes: int = 60, interval_minutes: int = 15
) -> DataFrame:
    """Lines of the latest complete slots before ``as_of``."""
    return segments.recent_segments(_lines(spark, data_dir), as_of, window_minutes, interval_minutes)


def record_id_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, line_no, record_id, stamp, seq)`` for lines with an id."""
    fielded = segments.with_fields(_lines(spark, data_dir))
    record_id = field(F.col("fields"), ID_FIELD)
    return fielded.where(record_id != "").select(
        "file_name", "line_no", record_id.alias("record_id"), record_id_parts(record_id).alias("p")
    ).select("file_name", "line_no", "record_id", "p.stamp", "p.seq")


def record_segment_slots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line with 2+ fields: id minute, event time, its slot, file and next slot."""
    fielded = segments.with_fields(_lines(spark, data_dir)).where(F.size("fields") >= 2)
    timed = fielded.select(
        "file_name",
        "line_no",
        id_minute(field(F.col("fields"), ID_FIELD)).alias("id_minute"),
        parse_feed_time(field(F.col("fields"), TIME_FIELD)).alias("event_time"),
    )
    return timed.select(
        "file_name",
        "line_no",
        "id_minute",
        "event_time",
        slot_start(F.col("event_time")).alias("slot_start"),
        slot_file_name(slot_start(F.col("event_time"))).alias("slot_file"),
        next_slot(F.col("event_time")).alias("next_slot"),
    )


def segment_event_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, line_no, ts)``: lines spread over their file's slot."""
    return feed.segment_event_times(_lines(spark, data_dir))


def segment_record_feed_job(
    spark: SparkSession, data_dir: str, as_of: str = "2015-02-19 00:07", window_minutes: int = 60
) -> DataFrame:
    """``(key, value, ts)`` of the messages published for the recent and newly listed files."""
    lines = _lines(spark, data_dir)
    files = feed.selected_feed_files(read_segment_index(spark, data_dir), as_of, window_minutes)
    out = run_dir(spark, "segment_record_feed")
    run_record_feed(spark, lines, files, out)
    return decode_records(spark.read.parquet(f"{out}/log")).select("key", "value", "ts")


# Reference SQL (DuckDB over the input tables) for the jobs above.

_TYPED_COLUMNS = ",\n       ".join(
    f"nullif(fields[{i + 1}], '') AS {name}" if name not in ("DATE", "SourceCollectionIdentifier")
    else (f"CASE WHEN regexp_full_match(fields[{i + 1}], '[0-9]{{14}}') THEN try_strptime(fields[{i + 1}], '%Y%m%d%H%M%S') END AS {name}"
          if name == "DATE" else f"TRY_CAST(nullif(trim(fields[{i + 1}]), '') AS INTEGER) AS {name}")
    for i, name in enumerate(RECORD_COLUMNS)
)

_NON_BLANK = "regexp_replace(value, '[ \\t\\n\\r\\f\\x0B]+', '', 'g') <> ''"

TYPED_SEGMENT_SCAN_SQL = f"""WITH {DECODED_LINES}
SELECT file_name, line_no,
       {_TYPED_COLUMNS}
FROM decoded WHERE {_NON_BLANK}"""

RAW_SEGMENT_LINES_SQL = f"""WITH {DECODED_LINES}
SELECT file_name, line_no, value FROM decoded"""

LENIENT_UTF8_LINES_SQL = f"""SELECT file_name, line_no, {utf8_dropping_sql('line')} AS value FROM gkg_lines"""

VALID_RAW_RECORDS_SQL = f"""WITH {DECODED_LINES}
SELECT file_name, line_no, fields[1] AS record_id, fields[2] AS raw_time, fields[24] AS all_names
FROM decoded WHERE len(fields) >= 24 AND fields[24] <> ''"""

SEGMENT_RANGE_SCAN_SQL = f"""WITH {DECODED_LINES}
SELECT file_name, line_no, nullif(fields[1], '') AS GKGRECORDID,
       CASE WHEN regexp_full_match(fields[2], '[0-9]{{14}}') THEN try_strptime(fields[2], '%Y%m%d%H%M%S') END AS DATE,
       nullif(fields[24], '') AS AllNames
FROM decoded
WHERE file_name >= '20150218230000' AND file_name < '20150220014501' AND {_NON_BLANK}"""

FIRST_SEGMENTS_SCAN_SQL = f"""WITH {DECODED_LINES},
chosen AS (
    SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, min(position) AS position
    FROM (SELECT * FROM segment_index ORDER BY position LIMIT 100) GROUP BY 1
)
SELECT c.position, d.file_name, d.line_no, d.value FROM decoded d JOIN chosen c ON c.file_name = d.file_name"""

RECENT_SEGMENTS_SCAN_SQL = f"""WITH {DECODED_LINES}
SELECT file_name, line_no, value FROM decoded
WHERE file_name >= '20150218230000' AND file_name < '20150218234501'"""

RECORD_ID_PARTS_SQL = f"""WITH {DECODED_LINES},
ids AS (
    SELECT file_name, line_no, fields[1] AS record_id,
           CASE WHEN regexp_full_match(fields[1], '\\+?[0-9]+-\\+?[0-9]+-*') THEN
                TRY_CAST(regexp_extract(fields[1], '^\\+?([0-9]+)-', 1) AS BIGINT) END AS s,
           CASE WHEN regexp_full_match(fields[1], '\\+?[0-9]+-\\+?[0-9]+-*') THEN
                TRY_CAST(regexp_extract(fields[1], '^\\+?[0-9]+-\\+?([0-9]+)', 1) AS BIGINT) END AS q
    FROM decoded WHERE fields[1] <> ''
)
SELECT file_name, line_no, record_id,
       CASE WHEN s IS NOT NULL AND q IS NOT NULL THEN s ELSE 0 END::BIGINT AS stamp,
       CASE WHEN s IS NOT NULL AND q IS NOT NULL THEN q ELSE 0 END::BIGINT AS seq
FROM ids"""

RECORD_SEGMENT_SLOTS_SQL = f"""WITH {DECODED_LINES},
timed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(substr(fields[1], 1, 12), '[0-9]{{12}}') THEN try_strptime(substr(fields[1], 1, 12), '%Y%m%d%H%M') END AS id_minute,
           {TYPED_TIME} AS event_time
    FROM decoded WHERE len(fields) >= 2
)
SELECT file_name, line_no, id_minute, event_time,
       time_bucket(INTERVAL 15 MINUTE, event_time) AS slot_start,
       strftime(time_bucket(INTERVAL 15 MINUTE, event_time), '%Y%m%d%H%M') || '00.gkg.csv' AS slot_file,
       time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS next_slot
FROM timed"""

SPREAD_TIMES = """numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS i,
           count(*) OVER (PARTITION BY file_name) AS n,
           first(value ORDER BY line_no) OVER (PARTITION BY file_name) AS first_value
    FROM texts
),
timed AS (
    SELECT *, coalesce(
               CASE WHEN regexp_full_match(substr(first_value, 1, 12), '[0-9]{12}') THEN try_strptime(substr(first_value, 1, 12), '%Y%m%d%H%M') END,
               strptime(substr(file_name, 1, 14), '%Y%m%d%H%M%S')) AS start
    FROM numbered
)"""

SEGMENT_EVENT_TIMES_SQL = f"""WITH texts AS (SELECT file_name, line_no, {utf8_replacing_sql('line')} AS value FROM gkg_lines),
{SPREAD_TIMES}
SELECT file_name, line_no, make_timestamp((epoch_ms(start) + i * (900000 // n)) * 1000) AS ts FROM timed"""

SEGMENT_RECORD_FEED_SQL = f"""WITH chosen AS (
    SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS file_name FROM segment_index
    WHERE regexp_extract(path, '([^/]*)$', 1) >= '20150218230000'
),
texts AS (
    SELECT l.file_name, l.line_no, {utf8_dropping_sql('l.line')} AS value
    FROM gkg_lines l JOIN chosen c ON c.file_name = l.file_name
),
{SPREAD_TIMES}
SELECT split_part(value, chr(9), 1) AS key, value, make_timestamp((epoch_ms(start) + i * (900000 // n)) * 1000) AS ts FROM timed"""
