"""Daily result lines: JSON objects and tuple-style text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.schema import DAILY_RESULT_SCHEMA


def daily_json_lines(results: DataFrame) -> DataFrame:
    """``(value)``: one compact JSON object per day.

    ``{"data":"yyyy-MM-dd","result":[{"topic":...,"count":...}, ...]}``; the
    day field is named ``data``, as viewers of the saved results expect.
    Strings are escaped by ``to_json``.
    """
    return results.select(
        F.to_json(
            F.struct(
                F.date_format("day", "yyyy-MM-dd").alias("data"),
                F.col("result").alias("result"),
            )
        ).alias("value")
    )


def daily_text_lines(results: DataFrame, separator: str = ", ") -> DataFrame:
    """``(day, report)``: ``(yyyy-MM-dd,(A,5), (B,4))`` per day."""
    items = F.transform(
        "result",
        lambda i: F.concat(F.lit("("), i["topic"], F.lit(","), i["count"].cast("string"), F.lit(")")),
    )
    report = F.concat(
        F.lit("("), F.date_format("day", "yyyy-MM-dd"), F.lit(","), F.array_join(items, separator), F.lit(")")
    )
    return results.select("day", report.alias("report"))


def write_daily_json_arrays(results: DataFrame, path: str) -> None:
    """Write the daily results as JSON arrays, one file per month.

    Each ``month=yyyy-MM`` folder holds one file with one array of that
    month's day objects in day order, the form viewers load whole; a month
    holds at most 31 days, so no array grows with the data.
    """
    day_objects = results.select(
        F.date_format("day", "yyyy-MM").alias("month"),
        "day",
        F.to_json(F.struct(F.date_format("day", "yyyy-MM-dd").alias("data"), F.col("result").alias("result"))).alias("value"),
    )
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("day", "value"))), lambda d: d["value"])
    arrays = day_objects.groupBy("month").agg(
        F.concat(F.lit("["), F.array_join(in_order, ","), F.lit("]")).alias("value")
    )
    arrays.write.partitionBy("month").text(path)


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row into the folder ``path``."""
    lines.select(column).write.mode("errorifexists").text(path)


def read_daily_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """``(day, result)`` from saved results, as JSON lines or as one JSON array."""
    raw = (
        spark.read.schema(DAILY_RESULT_SCHEMA)
        .option("multiLine", multiline)
        .option("recursiveFileLookup", "true")
        .json(path)
    )
    return raw.select(F.to_date("data").alias("day"), "result")
