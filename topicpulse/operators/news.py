"""What lies behind the counts: themes of the top names, and sources that are first with a story.

A record is a line with at least 24 fields, a valid time and a non-empty names
field. Records without a source take no part in the ranking of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.names import entry_names
from topicpulse.functions.text import field
from topicpulse.functions.times import parse_feed_time
from topicpulse.operators.daily import rank_topics
from topicpulse.schema import NAMES_FIELD, RECORD_COLUMNS, TIME_FIELD
from topicpulse.session import staged
from topicpulse.sources.segments import with_fields

_SOURCE_FIELD = RECORD_COLUMNS.index("SourceCommonName")
_THEMES_FIELD = RECORD_COLUMNS.index("Themes")

#: A story ends when its name isn't mentioned for longer than this.
STORY_GAP_SECONDS = 24 * 3600


def _records(lines: DataFrame, **columns: Column) -> DataFrame:
    """``time`` and ``columns`` of each record, from a one-row generator so that each is computed once."""
    fields = F.col("fields")
    row = F.struct(parse_feed_time(field(fields, TIME_FIELD)).alias("time"), *[c.alias(name) for name, c in columns.items()])
    filled = with_fields(lines).where((F.size(fields) > NAMES_FIELD) & (field(fields, NAMES_FIELD) != ""))
    return filled.select(F.inline(F.array(row))).where(F.col("time").isNotNull())


def top_topic_themes(lines: DataFrame, k: int = 10, n: int = 3) -> DataFrame:
    """``(day, topic, theme, records, excess, rank)``: what sets a day's top ``k`` names apart.

    ``excess`` is the theme's share of the name's records less its share of all
    records of the day. Each name keeps its ``n`` themes of greatest excess
    above 0, ties included; they are compared as whole numbers.
    """
    spark = lines.sparkSession
    themes = F.array_distinct(F.filter(F.split(field(F.col("fields"), _THEMES_FIELD), ";"), lambda t: t != ""))
    records = _records(lines, topics=entry_names(field(F.col("fields"), NAMES_FIELD)), themes=themes)
    records = staged(spark, records.select(F.to_date("time").alias("day"), "topics", "themes"), "record-themes")

    mentions = records.select("day", "themes", F.explode("topics").alias("topic"))
    counts = mentions.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("count"))
    top = rank_topics(counts).where(F.col("rank") <= k).select("day", "topic", F.col("count").alias("topic_records"))
    top = staged(spark, top, "top-topics")  # its size is then known before the join with all mentions
    both = mentions.join(top, ["day", "topic"]).select("day", "topic", "topic_records", F.explode("themes").alias("theme"))
    both = both.groupBy("day", "topic", "topic_records", "theme").agg(F.count(F.lit(1)).alias("records"))
    per_theme = records.select("day", F.explode("themes").alias("theme")).groupBy("day", "theme").agg(F.count(F.lit(1)).alias("theme_records"))
    per_day = records.groupBy("day").agg(F.count(F.lit(1)).alias("day_records"))

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    gain = product("records", "day_records") - product("theme_records", "topic_records")
    excess = F.col("records") / F.col("topic_records") - F.col("theme_records") / F.col("day_records")
    rank = F.rank().over(Window.partitionBy("day", "topic").orderBy(F.col("gain").desc()))
    compared = both.join(per_theme, ["day", "theme"]).join(per_day, "day").withColumn("gain", gain).where(F.col("gain") > 0)
    return compared.withColumn("rank", rank).where(F.col("rank") <= n).select("day", "topic", "theme", "records", excess.alias("excess"), "rank")


def source_times(lines: DataFrame) -> DataFrame:
    """``(name, source, day, first, last)``: when a source mentioned a name on a day, in Unix seconds."""
    names = F.filter(entry_names(field(F.col("fields"), NAMES_FIELD)), lambda name: name != "")
    records = _records(lines, source=field(F.col("fields"), _SOURCE_FIELD), names=names).where(F.col("source") != "")
    seconds = F.unix_seconds("time").alias("at")
    mentions = records.select("source", F.to_date("time").alias("day"), seconds, F.explode("names").alias("name"))
    return mentions.groupBy("name", "source", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))


def story_days(times: DataFrame) -> DataFrame:
    """``(name, day, start)`` of the stories that two or more sources have.

    A story is a series of mentions of one name without a gap of more than a
    day. Such a gap can't lie within a day, so one row per name and day is
    enough to find them all, however often a name occurs.
    """
    days = times.groupBy("name", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("source").alias("low"), F.max("source").alias("high")
    )
    by_day = Window.partitionBy("name").orderBy("day")
    begins = F.col("first") - F.lag("last").over(by_day) > STORY_GAP_SECONDS
    numbered = days.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("story", F.sum("begins").over(by_day))
    story = Window.partitionBy("name", "story")
    whole = numbered.select(
        "name", "day", F.min("first").over(story).alias("start"), (F.min("low").over(story) != F.max("high").over(story)).alias("shared")
    )
    return whole.where("shared").select("name", "day", "start")


def breaking_sources(times: DataFrame) -> DataFrame:
    """``(source, stories, firsts, mean_delay_seconds)`` from ``source_times``, which is read twice."""
    joined = times.join(story_days(times), ["name", "day"])
    part = joined.groupBy("name", "start", "source").agg((F.min("first") - F.col("start")).alias("delay"))
    return part.groupBy("source").agg(
        F.count(F.lit(1)).alias("stories"), F.count_if(F.col("delay") == 0).alias("firsts"), F.avg("delay").alias("mean_delay_seconds")
    )
