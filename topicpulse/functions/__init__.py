"""Column expressions shared by all jobs. Every function maps Columns to a
Column built from Spark's own functions, so it stays inside whole-stage code
generation and never leaves the JVM."""

from topicpulse.functions.text import (
    utf8_replacing,
    utf8_dropping,
    split_fields,
    field,
    nonempty,
    is_blank,
)
from topicpulse.functions.names import entry_names, stream_names
from topicpulse.functions.times import (
    parse_feed_time,
    raw_day,
    id_minute,
    slot_start,
    slot_file_name,
    next_slot,
    file_slot,
    slot_digits,
)
from topicpulse.functions.ids import record_id_parts
