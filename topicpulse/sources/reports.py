"""Saved daily results and viewer update messages.

Both are JSON text written by other programs, so each reader splits its
input into usable rows and a quarantine of the lines that do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from topicpulse.schema import DAILY_RESULT_SCHEMA, UPDATE_ITEM
from topicpulse.session import table_path

#: Like the result schemas, with the values' own JSON types.
_REPORT_TYPES = "data variant, result array<struct<topic: variant>>"
_UPDATE_TYPES = "array<struct<name: variant>>"
_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``daily_reports`` table: one saved JSON line per row."""
    return spark.read.parquet(table_path(data_dir, "daily_reports"))


def _is_text(value: Column) -> Column:
    """Whether a JSON value is a string, not a number that would be read as one."""
    return F.schema_of_variant(value) == "STRING"


def _is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    Spark's parser stops at the end of the first value, so the text is parsed
    inside an array and inside an object. Anything after the value would have to
    continue both, and nothing but white space does.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()


def _usable_report(parsed: Column, types: Column, is_json: Column) -> Column:
    day_text = parsed["data"]
    items_ok = F.forall(
        parsed["result"],
        lambda i: i.isNotNull() & i["topic"].isNotNull() & i["count"].isNotNull(),
    )
    return (
        is_json
        & parsed.isNotNull()
        & day_text.rlike(_DAY_TEXT)
        & F.try_to_date(day_text, "yyyy-MM-dd").isNotNull()
        & parsed["result"].isNotNull()
        & items_ok
        & _is_text(types["data"])
        & F.forall(types["result"], lambda i: _is_text(i["topic"]))
    )


def checked_reports(reports: DataFrame) -> DataFrame:
    """``(line, p, usable)``: each saved line, its parsed form and whether it can be used."""
    # Parsed in a one-row generator, so the usability filter stays above
    # the parse instead of being pushed below it and parsing each line again.
    row = F.struct(
        F.from_json("line", DAILY_RESULT_SCHEMA).alias("p"),
        F.from_json("line", _REPORT_TYPES).alias("_types"),
        _is_json(F.col("line")).alias("_json"),
    )
    usable = _usable_report(F.col("p"), F.col("_types"), F.col("_json"))
    return reports.select("line", F.inline(F.array(row))).select("line", "p", F.coalesce(usable, F.lit(False)).alias("usable"))


def parse_daily_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(results, quarantine)`` from saved lines ``(line)``.

    A usable line is a JSON object whose ``data`` is a yyyy-MM-dd date and
    whose ``result`` is an array of ``{topic, count}`` objects. Identical
    lines count once. ``results`` is ``(day, result)`` with items in line
    order; ``quarantine`` keeps the unusable lines' text.
    """
    parsed = checked_reports(reports.select("line").distinct())
    results = parsed.where("usable").select(
        F.to_date(F.col("p.data"), "yyyy-MM-dd").alias("day"), F.col("p.result").alias("result")
    )
    quarantine = parsed.where("NOT usable").select("line")
    return results, quarantine


def result_date_extent(results: DataFrame) -> DataFrame:
    """One row: the first and last day covered (both null when empty)."""
    return results.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def timeline_grid(results: DataFrame, k: int = 10) -> DataFrame:
    """``(day, topic_1 .. topic_k)``: topics by list position, not re-sorted."""
    return results.select(
        "day", *[F.get(F.col("result"), i)["topic"].alias(f"topic_{i + 1}") for i in range(k)]
    )


def calendar_results(
    results: DataFrame, start: str | None = None, end: str | None = None, step_days: int = 1
) -> DataFrame:
    """``(day, result)`` for every date from ``start`` to ``end`` by ``step_days``.

    Bounds default to the first and last day with a result; a date without a
    result gets a null result, a date with two results two rows. The
    calendar is generated from a one-row bounds table and left-joined.
    """
    extent = result_date_extent(results)
    lo = F.lit(start).cast("date") if start else F.col("first_day")
    hi = F.lit(end).cast("date") if end else F.col("last_day")
    calendar = extent.select(lo.alias("lo"), hi.alias("hi")).where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))
    ).select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {int(step_days)} DAYS"))).alias("day"))
    return calendar.join(results, "day", "left").select("day", "result")


def read_update_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``update_messages`` table: ``(tick, payload)``."""
    return spark.read.parquet(table_path(data_dir, "update_messages"))


def parse_update_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` from viewer messages ``(tick, payload)``.

    A payload, white space around it ignored, is a JSON array of
    ``{name, count}`` objects or one such object (a batch of one). ``rows``
    is ``(tick, position, name, count)``; ``quarantine`` keeps ``(tick,
    payload)`` of payloads that do not parse.
    """
    text = F.regexp_replace(F.col("payload"), r"^\s+|\s+\z", "")
    # Parsed in a one-row generator, so the usability filter stays above
    # the parse instead of being pushed below it and parsing each payload again.
    row = F.struct(
        F.from_json(text, ArrayType(UPDATE_ITEM)).alias("items"),
        F.from_json(text, _UPDATE_TYPES).alias("_types"),
        _is_json(text).alias("_json"),
    )
    parsed = messages.select("tick", "payload", F.inline(F.array(row)))
    usable = (
        F.col("_json")
        & F.col("items").isNotNull()
        & F.forall("items", lambda i: i.isNotNull() & i["name"].isNotNull() & i["count"].isNotNull())
        & F.forall("_types", lambda i: _is_text(i["name"]))
    )
    rows = parsed.where(usable).select("tick", F.posexplode("items").alias("pos", "item")).select(
        "tick", (F.col("pos") + 1).alias("position"), F.col("item.name").alias("name"), F.col("item.count").alias("count")
    )
    quarantine = parsed.where(~F.coalesce(usable, F.lit(False))).select("tick", "payload")
    return rows, quarantine
