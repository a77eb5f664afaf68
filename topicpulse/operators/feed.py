"""Replaying segment files as a time-stamped record stream.

A file of n lines is spread evenly over its 15-minute slot: the line at
0-based position i gets ``start + i * floor(900000 / n)`` milliseconds,
where ``start`` is the minute named by the first 12 characters of the
file's first line, or the file's slot if those do not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import utf8_dropping, utf8_replacing
from topicpulse.functions.times import SLOT_SECONDS, file_slot, id_minute
from topicpulse.operators.ordered import positions_in_groups, running_sums
from topicpulse.sources.segments import file_name_of, recent_slots, digits_of, parse_slot

#: Line numbers per bucket when numbering a file's lines; a bucket never
#: holds more lines than this, whatever the file's size.
LINE_BUCKET = 1 << 16


def spread_times(lines: DataFrame, text: str = "value") -> DataFrame:
    """Adds ``ts`` to ``(file_name, line_no, <text>)`` rows, spreading each file
    over its slot in ``line_no`` order."""
    headed = lines.withColumn("_minute", F.substring(text, 1, 12))
    numbered = positions_in_groups(
        headed, ["file_name"], "line_no", F.floor(F.col("line_no") / LINE_BUCKET), first_of=["_minute"]
    )
    start = F.coalesce(id_minute(F.col("first__minute")), file_slot(F.col("file_name")))
    step = F.floor(F.lit(SLOT_SECONDS * 1000) / F.col("group_size"))
    return numbered.withColumn(
        "ts", F.timestamp_millis(F.unix_millis(start) + F.col("position") * step)
    ).drop("_minute", "first__minute", "group_size", "position")


def segment_event_times(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, ts)`` for every line, blank ones included."""
    heads = lines.select("file_name", "line_no", F.substring(utf8_replacing(F.col("line")), 1, 12).alias("value"))
    return spread_times(heads).select("file_name", "line_no", "ts")


def selected_feed_files(index: DataFrame, as_of: str, window_minutes: int = 60) -> DataFrame:
    """``(file_name, published_at)`` of listed files from the recent window on.

    The first selected slot is ``as_of`` rounded down to 15 minutes minus the
    window; every file listed at or after it is taken once, however late it
    was listed.
    """
    first, _ = recent_slots(parse_slot(as_of), window_minutes, 15)
    names = index.select(file_name_of(F.col("path")).alias("file_name"), "published_at")
    return (
        names.where(F.col("file_name") >= F.lit(digits_of(first)))
        .groupBy("file_name")
        .agg(F.min("published_at").alias("published_at"))
    )


def timed_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(file_name, line_no, key, value, ts)`` for every line of the chosen files.

    ``value`` is the line with invalid bytes deleted, ``key`` the text
    before its first tab. The chosen files come from the file list, one row
    per file, and are joined by name.
    """
    chosen = lines.join(files.select("file_name"), "file_name", "left_semi")
    cleaned = chosen.select("file_name", "line_no", utf8_dropping(F.col("line")).alias("value"))
    return spread_times(cleaned).select("file_name", "line_no", F.substring_index("value", "\t", 1).alias("key"), "value", "ts")


def running_totals(increments: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """``(seq, name, count)``: each name's running total of ``increment`` by ``seq``."""
    return running_sums(
        increments, ["name"], [F.col("seq").asc()], "increment", F.floor(F.col("seq") / bucket_size), "count"
    ).select("seq", "name", "count")
