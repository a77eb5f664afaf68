"""Records that tell the same story, by the names that they share.

Records of a day are linked when they share enough names, both in number and as
a share of all names of the two. Records with the same names are taken as one
first. The rest is an exact join over pairs of names: a record's names are
ordered from the day's rarest to its most common, and two records that share
enough names must share two among the first ones of both. So names that fill
the news hardly ever bring two records together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.names import entry_names
from topicpulse.functions.text import field
from topicpulse.functions.times import parse_feed_time
from topicpulse.operators.components import connected
from topicpulse.schema import NAMES_FIELD, RECORD_COLUMNS, TIME_FIELD
from topicpulse.session import staged
from topicpulse.sources.segments import with_fields

SOURCE_FIELD = RECORD_COLUMNS.index("SourceCommonName")
#: Names that two records must share at least.
LEAST_SHARED = 3


def named_records(lines: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``(file_name, line_no, day, source, names)`` of the records with ``least`` names or more.

    ``names`` is sorted and without repeats or empty names.
    """
    fields = F.col("fields")
    record = F.struct(
        F.to_date(parse_feed_time(field(fields, TIME_FIELD))).alias("day"),
        field(fields, SOURCE_FIELD).alias("source"),
        F.sort_array(F.array_remove(entry_names(field(fields, NAMES_FIELD)), "")).alias("names"),
    )
    parsed = with_fields(lines).select("file_name", "line_no", F.inline(F.array(record)))
    return parsed.where(F.col("day").isNotNull() & (F.size("names") >= least))


def _name_pairs(names: Column, least: int) -> Column:
    """The pairs of names by which a record is looked up; ``names`` go from rare to common.

    Whoever is linked to the record shares at least half of its names, and
    ``least``. Two of these must be among the first ones.
    """
    needed = F.greatest(F.lit(least), F.ceil(F.size(names) / 2))
    first = F.slice(names, 1, (F.size(names) - needed + 2).cast("int"))

    def with_later(name: Column, i: Column) -> Column:
        return F.transform(F.slice(first, i + 2, F.size(first)), lambda other: F.array(name, other))

    return F.flatten(F.transform(first, with_later))


def _links(classes: DataFrame, least: int) -> DataFrame:
    """``(a, b)``: each linked pair of ``classes`` (id, day, names) once."""
    mentions = classes.select("id", "day", F.explode("names").alias("name"))
    common = mentions.groupBy("day", "name").agg(F.count(F.lit(1)).alias("n"))
    ordered = mentions.join(common, ["day", "name"]).groupBy("id", "day").agg(F.sort_array(F.collect_list(F.struct("n", "name")))["name"].alias("names"))
    keyed = ordered.select("id", "day", "names", F.explode(_name_pairs(F.col("names"), least)).alias("pair"))
    keyed = staged(classes.sparkSession, keyed, "story-names")
    other = keyed.select("day", "pair", F.col("id").alias("other"), F.col("names").alias("other_names"))
    shared = F.array_intersect("names", "other_names")
    enough = (F.size(shared) >= least) & (3 * F.size(shared) >= F.size("names") + F.size("other_names"))
    # Many pairs of names can bring two records together; the first that they share counts.
    once = F.slice(shared, 1, 2) == F.col("pair")
    met = keyed.join(other, ["day", "pair"]).where((F.col("id") < F.col("other")) & enough & once)
    return met.select(F.col("id").alias("a"), F.col("other").alias("b"))


def same_story_records(lines: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """The records of every story that two or more records tell.

    Two records of one day are linked if they share ``least`` names and half of
    all names that either has; a story is what links join, directly or through
    other records. Returns file_name, line_no, day, story_file_name and
    story_line_no (the story's first record), records (its size) and sources
    (how many different ones it has).
    """
    spark = lines.sparkSession
    records = staged(spark, named_records(lines, least), "named-records")
    place = F.struct("file_name", "line_no")
    classes = staged(spark, records.groupBy("day", "names").agg(F.min(place).alias("id")), "name-sets")
    stories = connected(_links(classes, least), "stories").select(F.col("node").alias("id"), "root")
    told = classes.join(stories, "id", "left").select("day", "names", F.coalesce("root", "id").alias("story"))
    found = staged(spark, records.join(told, ["day", "names"]).drop("names"), "story-records")
    by_source = found.groupBy("story", "source").agg(F.count(F.lit(1)).alias("n"))
    sizes = by_source.groupBy("story").agg(F.sum("n").alias("records"), F.count_if(F.col("source") != "").alias("sources")).where("records > 1")
    return found.join(sizes, "story").select(
        "file_name",
        "line_no",
        "day",
        F.col("story.file_name").alias("story_file_name"),
        F.col("story.line_no").alias("story_line_no"),
        "records",
        "sources",
    )
