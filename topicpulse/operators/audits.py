"""Audits of the raw feed: where readings disagree, repeats, lateness, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.names import entry_names
from topicpulse.functions.text import field, is_blank, utf8_replacing
from topicpulse.functions.times import SLOT_SECONDS, file_slot, parse_feed_time
from topicpulse.operators.mentions import typed_day_check, typed_record_topics
from topicpulse.schema import NAMES_FIELD, TIME_FIELD
from topicpulse.sources.segments import file_name_of, with_fields


def raw_typed_day_mismatch(lines: DataFrame) -> DataFrame:
    """Lines whose untyped and typed day differ, or where only one exists."""
    both = typed_day_check(lines)
    typed_text = F.date_format("typed_day", "yyyy-MM-dd")
    differs = (F.col("raw_day").isNull() != F.col("typed_day").isNull()) | (
        F.col("raw_day").isNotNull() & F.col("typed_day").isNotNull() & (F.col("raw_day") != typed_text)
    )
    return both.where(differs)


def scan_agreement(lines: DataFrame) -> DataFrame:
    """Per file: records and mentions as the untyped and the typed reading count them.

    One pass over the lines; both readings are conditional sums of the same
    rows, so a file never has to be re-read.
    """
    fields = F.col("fields")
    raw_time = field(fields, TIME_FIELD)
    names = field(fields, NAMES_FIELD)
    has_names = (F.size(fields) >= NAMES_FIELD + 1) & (names != "")
    raw_ok = has_names & (F.length(raw_time) >= 8)
    typed_ok = has_names & parse_feed_time(raw_time).isNotNull()
    per_line = with_fields(lines).select(
        "file_name",
        raw_ok.alias("raw_ok"),
        typed_ok.alias("typed_ok"),
        F.when(has_names, F.size(entry_names(names))).otherwise(0).alias("n_topics"),
    )
    return per_line.groupBy("file_name").agg(
        F.count_if("raw_ok").alias("raw_records"),
        F.count_if("typed_ok").alias("typed_records"),
        F.sum(F.when(F.col("raw_ok"), F.col("n_topics")).otherwise(0)).cast("bigint").alias("raw_mentions"),
        F.sum(F.when(F.col("typed_ok"), F.col("n_topics")).otherwise(0)).cast("bigint").alias("typed_mentions"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines occurring more than once in a file (exact bytes).

    ``(file_name, record_id, copies, first_line_no)``. Lines are grouped by
    their SHA-256 digest in one pass, so the shuffle carries 32 bytes and the
    record id of each distinct line instead of its text.
    """
    value = utf8_replacing(F.col("line"))
    digested = lines.where(~is_blank(value)).select(
        "file_name", "line_no", F.substring_index(value, "\t", 1).alias("record_id"), F.sha2("line", 256).alias("digest")
    )
    return (
        digested.groupBy("file_name", "record_id", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") >= 2)
        .drop("digest")
    )


def name_case_variants(lines: DataFrame) -> DataFrame:
    """Spellings that differ exactly but lower-case to the same text.

    ``(lowered, spellings, records)``. Topics are collapsed to distinct
    spellings with a partial aggregate first, so the grouping by lower-case
    form only sees one row per spelling.
    """
    per_spelling = (
        typed_record_topics(lines)
        .select(F.explode("topics").alias("topic"))
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return (
        per_spelling.groupBy(F.lower("topic").alias("lowered"))
        .agg(
            F.sort_array(F.collect_list("topic")).alias("spellings"),
            F.sum("records").cast("bigint").alias("records"),
        )
        .where(F.size("spellings") >= 2)
    )


def late_record_profile(lines: DataFrame) -> DataFrame:
    """Per file with records: how many carry a time before the file's slot.

    ``max_lateness_seconds`` is slot start minus the earliest record time,
    or 0 when no record is early. One aggregate per file, no join.
    """
    records = typed_record_topics(lines).select("file_name", "DATE")
    slot = file_slot(F.col("file_name"))
    per_file = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("DATE") < slot).alias("late_records"),
        F.min("DATE").alias("earliest"),
    )
    lateness = F.unix_seconds(file_slot(F.col("file_name"))) - F.unix_seconds("earliest")
    return per_file.select(
        "file_name",
        "records",
        "late_records",
        F.greatest(F.coalesce(lateness, F.lit(0)), F.lit(0)).cast("bigint").alias("max_lateness_seconds"),
    )


def segment_coverage(index: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per 15-minute slot of the feed's span: listing, lateness, size.

    The span runs from the smallest to the largest slot named by the list or
    the lines. Its rows number the span's length over 15 minutes, so the
    running "earlier slot listed later" check is a window over that small
    table; the lines are reduced to one count per file before the join.
    """
    listed = (
        index.select(
            file_slot(file_name_of(F.col("path"))).alias("slot"),
            "position",
            "published_at",
        )
        .where(F.col("slot").isNotNull())
        .groupBy("slot")
        .agg(F.min_by(F.struct("position", "published_at"), "position").alias("first"))
        .select("slot", F.col("first.position").alias("list_position"), F.col("first.published_at").alias("published_at"))
    )
    sizes = (
        lines.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(file_slot(F.col("file_name")).alias("slot"), "lines")
        .where(F.col("slot").isNotNull())
        .groupBy("slot")
        .agg(F.sum("lines").alias("lines"))
    )
    bounds = listed.select("slot").unionByName(sizes.select("slot")).agg(
        F.min("slot").alias("lo"), F.max("slot").alias("hi")
    )
    span = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS"))).alias("slot")
    )
    joined = span.join(listed, "slot", "left").join(sizes, "slot", "left")
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_end = F.unix_seconds("slot") + SLOT_SECONDS
    return joined.select(
        "slot",
        F.col("list_position").isNotNull().alias("listed"),
        "list_position",
        (F.unix_seconds("published_at") - slot_end).cast("bigint").alias("lateness_seconds"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.max("list_position").over(earlier) > F.col("list_position"), F.lit(False)).alias("out_of_order"),
    )


def replayed_messages(topic: DataFrame) -> DataFrame:
    """Messages sent more than once: equal key, value and timestamp.

    ``(key, ts, copies, first_offset, partitions)``. Messages are grouped in
    one pass by key, time and the SHA-256 digest of the value (null for a null
    value), so values never cross the shuffle.
    """
    grouped = topic.groupBy("key", F.sha2("value", 256).alias("digest"), "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("first"),
        F.sort_array(F.collect_set("partition")).alias("partitions"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        utf8_replacing(F.col("key")).alias("key"),
        F.col("timestamp").alias("ts"),
        "copies",
        F.col("first.offset").alias("first_offset"),
        "partitions",
    )


def last_published_keys(topic: DataFrame, default_key: str = "20150218230000-0") -> DataFrame:
    """Per partition, the key of the message with the highest offset.

    An empty topic gives one row ``(0, default_key)``, the position a
    feeder starts from.
    """
    latest = topic.groupBy("partition").agg(
        utf8_replacing(F.max_by("key", "offset")).alias("key")
    )
    messages = topic.agg(F.count(F.lit(1)).alias("messages"))
    fallback = messages.where(F.col("messages") == 0).select(
        F.lit(0).cast("int").alias("partition"), F.lit(default_key).alias("key")
    )
    return latest.unionByName(fallback)
