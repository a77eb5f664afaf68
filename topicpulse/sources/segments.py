"""Segment lines: the raw input of every batch job.

The feed publishes one tab-separated file per 15-minute slot, named
``yyyyMMddHHmm00.gkg.csv``. Jobs take a DataFrame of its lines,
``(file_name, line_no, line)``, where ``line`` holds the raw bytes and
``line_no`` increases in file order. ``read_lines`` loads such a table;
``read_segment_files`` builds the same shape from the files themselves.

Only the file name filter touches the storage layout, so every range
selection below is expressed on ``file_name`` and reaches the scan as a
pushed filter (Parquet row-group skipping, or file pruning for raw files).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.functions.text import field, is_blank, nonempty, split_fields, utf8_dropping, utf8_replacing
from topicpulse.functions.times import FEED_TIME_FORMAT, SEGMENT_SUFFIX, parse_feed_time
from topicpulse.schema import ID_FIELD, NAMES_FIELD, RECORD_SCHEMA, TIME_FIELD
from topicpulse.session import table_path

#: First slot of the feed's archive, the default start of a slot range.
FIRST_SLOT = "2015-02-18 23:00"

#: Named presets for the last slot of a range (counted in files from FIRST_SLOT).
RANGE_PRESETS = {
    "10": "2015-02-19 01:15",
    "100": "2015-02-20 01:45",
    "1000": "2015-03-01 10:45",
    "10000": "2015-06-03 07:00",
    "100000": "2018-01-08 18:00",
}

#: Multiplier that keeps line numbers of later file splits above earlier ones.
_SPLIT_STRIDE = 1 << 28


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``gkg_lines`` table of a data folder: ``(file_name, line_no, line)``."""
    return spark.read.parquet(table_path(data_dir, "gkg_lines"))


def read_segment_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Segment files read straight from storage, in the shape of ``read_lines``.

    Files are read as text, and ``line`` gets the raw bytes back, so invalid
    UTF-8 is kept for the decoders to handle. ``line_no`` is the split's byte
    offset scaled up plus the row's index in its task, which increases in file
    order (it is not contiguous).
    """
    return numbered_lines(placed_lines(spark.read.option("pathGlobFilter", "*" + SEGMENT_SUFFIX).text(paths)))


def placed_lines(text: DataFrame) -> DataFrame:
    """``(file_name, block, line)`` of a text source, batch or stream; ``block`` is where the line's split starts."""
    return text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )


def numbered_lines(placed: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of ``placed_lines`` in the order they were read."""
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return placed.select("file_name", (F.col("block") * F.lit(_SPLIT_STRIDE) + in_task).alias("line_no"), "line")


def decoded(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, value)``: lines decoded with U+FFFD for bad bytes."""
    return lines.select("file_name", "line_no", utf8_replacing(F.col("line")).alias("value"))


def lenient(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, value)``: lines decoded with bad bytes deleted.

    Genuine U+FFFD characters stay; nothing is dropped.
    """
    return lines.select("file_name", "line_no", utf8_dropping(F.col("line")).alias("value"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Decoded lines plus ``fields``, the tab-separated fields.

    ``value`` and ``fields`` come out of a one-row generator. Filters on
    them then stay above it; Catalyst would otherwise push each filter below
    the projection and decode and split a line once per reference to a field.
    """
    text = utf8_replacing(F.col("line"))
    staged = lines.select("file_name", "line_no", text.alias("_text"))
    pair = F.struct(F.col("_text").alias("value"), split_fields(F.col("_text")).alias("fields"))
    return staged.select("file_name", "line_no", F.inline(F.array(pair)))


def _typed_columns(fields: Column) -> list[Column]:
    """The 27 record columns from a field array, by position."""
    out = []
    for i, spec in enumerate(RECORD_SCHEMA.fields):
        text = nonempty(field(fields, i))
        if spec.name == "DATE":
            text = parse_feed_time(text)
        elif spec.dataType.typeName() != "string":
            text = text.try_cast(spec.dataType)
        out.append(text.alias(spec.name))
    return out


def typed_records(lines: DataFrame) -> DataFrame:
    """Every non-blank line as a typed 27-column record, with its position.

    Field i fills column i; empty or absent fields are null and fields after
    the 27th are ignored. Quotes are ordinary characters. ``DATE`` is a
    24-hour UTC ``yyyyMMddHHmmss`` stamp, else null.
    """
    parsed = with_fields(lines).where(~is_blank(F.col("value")))
    return parsed.select("file_name", "line_no", *_typed_columns(F.col("fields")))


def typed_scan(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)`` for the typed reading.

    ``records`` holds every non-blank line typed. ``quarantine`` holds the
    lines that cannot serve as records (fewer than 24 fields, or a ``DATE``
    that does not parse) with ``file_name``, ``line_no``, ``reason`` and the
    decoded ``value``, so they can be inspected or replayed.
    """
    parsed = with_fields(lines).where(~is_blank(F.col("value")))
    records = parsed.select("file_name", "line_no", *_typed_columns(F.col("fields")))
    short = F.size("fields") < NAMES_FIELD + 1
    bad_time = parse_feed_time(field(F.col("fields"), TIME_FIELD)).isNull()
    quarantine = parsed.where(short | bad_time).select(
        "file_name",
        "line_no",
        F.when(short, F.lit("fewer than 24 fields")).otherwise(F.lit("unparseable DATE")).alias("reason"),
        "value",
    )
    return records, quarantine


def rejected_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, reason, value)`` of non-empty lines that are no records.

    The reason is ``fields`` (fewer than 24) or ``time`` (no valid time in the second).
    """
    short = F.size("fields") < NAMES_FIELD + 1
    bad_time = parse_feed_time(field(F.col("fields"), TIME_FIELD)).isNull()
    reason = F.when(short, "fields").when(bad_time, "time")
    filled = with_fields(lines).where(F.col("value") != "")
    return filled.select("file_name", "line_no", reason.alias("reason"), "value").where(F.col("reason").isNotNull())


def time_and_names(lines: DataFrame) -> DataFrame:
    """The typed reading narrowed to what counting needs.

    ``(file_name, line_no, DATE, AllNames)`` for every non-blank line; the
    other 25 columns are never computed.
    """
    return typed_records(lines).select("file_name", "line_no", "DATE", "AllNames")


def valid_raw_records(lines: DataFrame) -> DataFrame:
    """Raw lines that can serve as records, split by position.

    Keeps lines with at least 24 fields and a non-empty names field; the id
    and time are kept as text (empty, not null, when empty).
    """
    parsed = with_fields(lines)
    return parsed.where(
        (F.size("fields") >= NAMES_FIELD + 1) & (field(F.col("fields"), NAMES_FIELD) != "")
    ).select(
        "file_name",
        "line_no",
        field(F.col("fields"), ID_FIELD).alias("record_id"),
        field(F.col("fields"), TIME_FIELD).alias("raw_time"),
        field(F.col("fields"), NAMES_FIELD).alias("all_names"),
    )


def digits_of(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%d%H%M%S")


def parse_slot(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def slot_range_filter(first: dt.datetime, last: dt.datetime | None) -> Column:
    """A pushable filter on ``file_name`` for slots ``first`` to ``last`` inclusive, or to the newest.

    File names start with the slot's 14 digits, so plain string bounds select
    them: Parquet skips row groups and the file source skips files.
    """
    name = F.col("file_name")
    from_first = name >= F.lit(digits_of(first))
    return from_first if last is None else from_first & (name < F.lit(digits_of(last + dt.timedelta(seconds=1))))


def segment_range(
    lines: DataFrame,
    first: str = FIRST_SLOT,
    last: str | None = None,
    preset: str | None = "100",
) -> DataFrame:
    """Lines of the files whose slot lies in ``[first, last]``.

    ``last`` may instead come from a named preset; with any other preset the
    range has no end. Slots are ``yyyy-MM-dd HH:mm`` in UTC.
    """
    last = last or RANGE_PRESETS.get(preset)
    return lines.where(slot_range_filter(parse_slot(first), parse_slot(last) if last else None))


def segment_range_scan(lines: DataFrame, **range_args) -> DataFrame:
    """Time and names of the non-blank lines of a slot range.

    ``(file_name, line_no, GKGRECORDID, DATE, AllNames)``.
    """
    return typed_records(segment_range(lines, **range_args)).select(
        "file_name", "line_no", "GKGRECORDID", "DATE", "AllNames"
    )


def file_name_of(path: Column) -> Column:
    """The text of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def lines_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``lines`` of the files named in ``files``, with the columns of both.

    The first and last name bound the scan, so Parquet skips the row groups
    of other slots.
    """
    first, last = files.agg(F.min("file_name"), F.max("file_name")).first()
    return lines.where(F.col("file_name").between(F.lit(first), F.lit(last))).join(files, "file_name")


def first_segments(index: DataFrame, lines: DataFrame, n: int = 100) -> DataFrame:
    """Lines of the first ``n`` files of the segment list, in list order.

    ``index`` is the feed's file list ``(position, path, ...)``. Listing order
    decides, not slot order.
    """
    chosen = (
        index.orderBy("position")
        .limit(n)
        .groupBy(file_name_of(F.col("path")).alias("file_name"))
        .agg(F.min("position").alias("position"))
    )
    return decoded(lines).join(chosen, "file_name").select("position", "file_name", "line_no", "value")


def recent_slots(as_of: dt.datetime, window_minutes: int = 60, interval_minutes: int = 15) -> tuple[dt.datetime, dt.datetime]:
    """First and last complete slot before ``as_of``.

    ``as_of`` is rounded down to the interval; the slots run from that minus
    the window to that minus one interval. The interval must divide an hour.
    """
    if 60 % interval_minutes:
        raise ValueError("interval must divide 60 minutes")
    floored = as_of.replace(second=0, microsecond=0, minute=as_of.minute - as_of.minute % interval_minutes)
    return (
        floored - dt.timedelta(minutes=window_minutes),
        floored - dt.timedelta(minutes=interval_minutes),
    )


def recent_segments(
    lines: DataFrame,
    as_of: str = "2015-02-19 00:07",
    window_minutes: int = 60,
    interval_minutes: int = 15,
) -> DataFrame:
    """Decoded lines of the latest complete slots before ``as_of`` (UTC)."""
    first, last = recent_slots(parse_slot(as_of), window_minutes, interval_minutes)
    return decoded(lines.where(slot_range_filter(first, last)))


__all__ = [
    "FEED_TIME_FORMAT",
    "FIRST_SLOT",
    "RANGE_PRESETS",
    "read_lines",
    "read_segment_files",
    "decoded",
    "lenient",
    "with_fields",
    "typed_records",
    "typed_scan",
    "time_and_names",
    "valid_raw_records",
    "slot_range_filter",
    "segment_range",
    "segment_range_scan",
    "file_name_of",
    "first_segments",
    "lines_of_files",
    "rejected_lines",
    "recent_slots",
    "recent_segments",
]
