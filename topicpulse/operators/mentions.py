"""Records and the names they mention.

A record is a line with at least 24 fields, a ``DATE`` that parses as a
24-hour UTC ``yyyyMMddHHmmss`` stamp and a non-empty names field. Each
record mentions each of its distinct names once; a repeated line is a new
record. Names are de-duplicated inside the record before anything is
shuffled, so the mention table is as small as it can be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.names import entry_names
from topicpulse.functions.text import field
from topicpulse.functions.times import parse_feed_time, raw_day
from topicpulse.schema import NAMES_FIELD, TIME_FIELD
from topicpulse.sources.segments import time_and_names, with_fields


def typed_record_topics(lines: DataFrame) -> DataFrame:
    """Records of the typed reading: ``(file_name, line_no, DATE, day, topics)``.

    Records without a valid time or names are dropped here. The time and
    the names come out of a one-row generator, so the validity filters and
    the filter Catalyst infers from a later ``explode`` (non-empty topics)
    stay above it; pushed below, each would parse the time or split the
    names a second time per line.
    """
    row = F.struct(F.col("DATE").alias("DATE"), entry_names(F.col("AllNames")).alias("topics"))
    records = (
        time_and_names(lines)
        .select("file_name", "line_no", F.inline(F.array(row)))
        .where(F.col("DATE").isNotNull() & F.col("topics").isNotNull())
    )
    return records.select("file_name", "line_no", "DATE", F.to_date("DATE").alias("day"), "topics")


def raw_record_topics(lines: DataFrame) -> DataFrame:
    """Records of the untyped reading: ``(file_name, line_no, day, topics)``.

    A line counts with at least 24 fields, a non-empty names field and a
    time field of at least 8 characters; ``day`` is the ``yyyy-MM-dd`` text
    of its first 8 characters, unvalidated.
    """
    fields = F.col("fields")
    raw_time = field(fields, TIME_FIELD)
    names = field(fields, NAMES_FIELD)
    return (
        with_fields(lines)
        .where((F.size(fields) >= NAMES_FIELD + 1) & (names != "") & (F.length(raw_time) >= 8))
        .select("file_name", "line_no", raw_day(raw_time).alias("day"), entry_names(names).alias("topics"))
    )


def explode_topics(records: DataFrame, *keep: str) -> DataFrame:
    """One row per record and topic, keeping the ``keep`` columns."""
    return records.select(*keep, F.explode("topics").alias("topic"))


def record_mentions(lines: DataFrame) -> DataFrame:
    """The mention table: ``(file_name, line_no, day, topic)``."""
    return explode_topics(typed_record_topics(lines), "file_name", "line_no", "day")


def typed_day_check(lines: DataFrame) -> DataFrame:
    """Both readings of the day for lines with 24+ fields and names.

    ``(file_name, line_no, raw_time, raw_day, typed_day)``.
    """
    fields = F.col("fields")
    raw_time = field(fields, TIME_FIELD)
    return (
        with_fields(lines)
        .where((F.size(fields) >= NAMES_FIELD + 1) & (field(fields, NAMES_FIELD) != ""))
        .select(
            "file_name",
            "line_no",
            raw_time.alias("raw_time"),
            raw_day(raw_time).alias("raw_day"),
            F.to_date(parse_feed_time(raw_time)).alias("typed_day"),
        )
    )
