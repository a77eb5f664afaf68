"""Feed times: 14-digit stamps, days and 15-minute slots (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pattern of the feed's ``DATE`` field and of segment file names (24-hour).
FEED_TIME_FORMAT = "yyyyMMddHHmmss"

#: Length of one publishing slot, in seconds.
SLOT_SECONDS = 15 * 60

#: Suffix of a segment file name after its 14 digits.
SEGMENT_SUFFIX = ".gkg.csv"


def parse_feed_time(text: Column) -> Column:
    """A ``yyyyMMddHHmmss`` stamp as a timestamp, or null if it does not parse."""
    return F.try_to_timestamp(text, F.lit(FEED_TIME_FORMAT))


def raw_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text from the first 8 characters, unvalidated; null if shorter."""
    return F.when(
        F.length(text) >= 8,
        F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)),
    )


def id_minute(record_id: Column) -> Column:
    """The UTC minute named by the first 12 characters of a record id."""
    return F.try_to_timestamp(F.substring(record_id, 1, 12), F.lit("yyyyMMddHHmm"))


def slot_start(ts: Column, seconds: int = SLOT_SECONDS) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def next_slot(ts: Column, seconds: int = SLOT_SECONDS) -> Column:
    """The first slot boundary strictly after ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds + seconds)


def slot_file_name(slot: Column) -> Column:
    """Segment file name of a slot: ``yyyyMMddHHmm00.gkg.csv``."""
    return F.concat(F.date_format(slot, "yyyyMMddHHmm"), F.lit("00" + SEGMENT_SUFFIX))


def slot_digits(ts: Column) -> Column:
    """A timestamp as the 14 digits used in file names."""
    return F.date_format(ts, FEED_TIME_FORMAT)


def file_slot(file_name: Column) -> Column:
    """The slot a segment file name stands for (its first 14 digits)."""
    return parse_feed_time(F.substring(file_name, 1, 14))
