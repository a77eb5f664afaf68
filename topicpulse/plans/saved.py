"""Jobs over saved daily results and viewer update messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.session import prepare, run_dir
from topicpulse.sources import reports


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    results, _ = reports.parse_daily_reports(reports.read_daily_reports(spark, data_dir))
    return results


def daily_report_parse_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``(day, result)`` of every distinct usable saved line.

    Lines that don't parse are written to ``quarantine_dir`` (a fresh shared
    folder if not given).
    """
    prepare(spark)
    results, unusable = reports.parse_daily_reports(reports.read_daily_reports(spark, data_dir))
    unusable.write.parquet(quarantine_dir or run_dir(spark, "unusable-reports"))
    return results


def result_date_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(first_day, last_day)`` of the saved results."""
    return reports.result_date_extent(_results(spark, data_dir))


def daily_timeline_grid_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(day, topic_1 .. topic_k)`` by list position."""
    return reports.timeline_grid(_results(spark, data_dir), k)


def calendar_results_job(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, step_days: int = 1
) -> DataFrame:
    """``(day, result)`` for every date of a range, blank where nothing was saved."""
    return reports.calendar_results(_results(spark, data_dir), start, end, step_days)


def update_batch_parse_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``(tick, position, name, count)`` of every valid update message.

    Messages that don't parse are written to ``quarantine_dir`` (a fresh shared
    folder if not given).
    """
    prepare(spark)
    rows, unusable = reports.parse_update_messages(reports.read_update_messages(spark, data_dir))
    unusable.write.parquet(quarantine_dir or run_dir(spark, "unusable-updates"))
    return rows


# Reference SQL (DuckDB over the input tables) for the jobs above.

USABLE_REPORTS = """parsed AS (
    SELECT line, json_type(j) AS kind, json_type(j, '$.data') AS data_kind, json_extract_string(j, '$.data') AS data,
           json_type(j, '$.result') AS result_kind, j
    FROM (SELECT DISTINCT line, TRY_CAST(line AS JSON) AS j FROM daily_reports)
),
usable AS (
    SELECT line, try_strptime(data, '%Y-%m-%d')::DATE AS day, j FROM parsed
    WHERE kind = 'OBJECT' AND data_kind = 'VARCHAR' AND regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(data, '%Y-%m-%d') IS NOT NULL AND result_kind = 'ARRAY'
      AND NOT EXISTS (
          SELECT 1 FROM (SELECT unnest(json_extract(j, '$.result[*]')) AS item)
          WHERE json_type(item) <> 'OBJECT' OR json_type(item, '$.topic') IS DISTINCT FROM 'VARCHAR'
             OR json_type(item, '$.count') NOT IN ('BIGINT', 'UBIGINT')
      )
),
results AS (
    SELECT day, from_json(json_extract(j, '$.result'), '[{"topic":"VARCHAR","count":"BIGINT"}]') AS result FROM usable
)"""

DAILY_REPORT_PARSE_SQL = f"""WITH {USABLE_REPORTS}
SELECT day, result FROM results"""

RESULT_DATE_EXTENT_SQL = f"""WITH {USABLE_REPORTS}
SELECT min(day) AS first_day, max(day) AS last_day FROM results"""

DAILY_TIMELINE_GRID_SQL = f"""WITH {USABLE_REPORTS}
SELECT day, {", ".join(f"result[{i}].topic AS topic_{i}" for i in range(1, 11))} FROM results"""

CALENDAR_RESULTS_SQL = f"""WITH {USABLE_REPORTS},
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM results
)
SELECT c.day, r.result FROM calendar c LEFT JOIN results r ON r.day = c.day"""

UPDATE_BATCH_PARSE_SQL = """WITH parsed AS (
    SELECT tick, TRY_CAST(trim(payload, ' ' || chr(9) || chr(10) || chr(13)) AS JSON) AS j FROM update_messages
),
batches AS (
    SELECT tick, CASE WHEN json_type(j) = 'OBJECT' THEN json_array(j) ELSE j END AS items
    FROM parsed WHERE json_type(j) IN ('ARRAY', 'OBJECT')
),
items AS (
    SELECT tick, unnest(json_extract(items, '$[*]')) AS item, generate_subscripts(json_extract(items, '$[*]'), 1) AS position,
           items AS batch
    FROM batches
),
valid AS (
    SELECT batch FROM items GROUP BY tick, batch
    HAVING bool_and(json_type(item) = 'OBJECT' AND json_type(item, '$.name') = 'VARCHAR'
                    AND json_type(item, '$.count') IN ('BIGINT', 'UBIGINT'))
)
SELECT tick, position::INT AS position, json_extract_string(item, '$.name') AS name,
       json_extract(item, '$.count')::BIGINT AS count
FROM items WHERE batch IN (SELECT batch FROM valid)"""
