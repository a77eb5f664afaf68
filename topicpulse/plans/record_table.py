"""The job that keeps the clean record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.plans.sql_lines import DECODED_LINES, TYPED_TIME
from topicpulse.session import prepare, run_dir
from topicpulse.sources.segments import read_lines
from topicpulse.streaming.record_table import read_record_table, run_record_table
from topicpulse.streaming.sources import table_stream_path


def latest_record_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(record_id, event_time, source, url, themes, names, file_name)``: every record once, in its newest version.

    The table lies in ``out_dir`` (a fresh shared folder if not given) and is
    brought up to date with the files published since the last run.
    """
    prepare(spark)
    out = out_dir or run_dir(spark, "latest_record_table")
    run_record_table(spark, table_stream_path(data_dir, "segment_index"), read_lines(spark, data_dir), out)
    return read_record_table(spark, out)


# Reference SQL (DuckDB over the input tables).


def _distinct_texts(items: str) -> str:
    """The non-empty texts of a list, each at its first place."""
    return f"list_filter({items}, lambda t, i: t <> '' AND list_position({items}, t) = i)"


_THEMES = "string_split(fields[8], ';')"
_NAMES = "list_transform(string_split(fields[24], ';'), lambda e: split_part(e, ',', 1))"

LATEST_RECORD_TABLE_SQL = f"""WITH {DECODED_LINES},
files AS (
    SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, min(published_at) AS published_at FROM segment_index GROUP BY 1
),
versions AS (
    SELECT d.*, {TYPED_TIME} AS ts,
           row_number() OVER (PARTITION BY fields[1] ORDER BY published_at DESC, d.file_name DESC, line_no DESC) AS version
    FROM decoded d JOIN files f ON f.file_name = d.file_name
    WHERE len(fields) >= 24 AND fields[1] <> '' AND {TYPED_TIME} IS NOT NULL
)
SELECT fields[1] AS record_id, ts AS event_time, nullif(fields[4], '') AS source, nullif(fields[5], '') AS url,
       {_distinct_texts(_THEMES)} AS themes, {_distinct_texts(_NAMES)} AS names, file_name
FROM versions WHERE version = 1"""
