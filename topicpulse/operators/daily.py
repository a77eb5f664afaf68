"""Daily counts, ranks and top-k reports.

Plan shape: mentions are counted with a partial (map-side) and a final hash
aggregate on ``(day, topic)``, so even a name carried by a large share of
all records collapses to one row per task before the shuffle. Top-k
ranking then partitions by day; with a literal ``k`` Spark adds a partial
``WindowGroupLimit`` before that shuffle, so each day's task only sees the
leading candidates of every partition. Full ranking of every topic works on
the day's distinct count values, never on all of a day's topics at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.operators.mentions import explode_topics


def daily_topic_counts(records: DataFrame) -> DataFrame:
    """``(day, topic, count)``: records of each day mentioning each topic."""
    return explode_topics(records, "day").groupBy("day", "topic").agg(F.count(F.lit(1)).alias("count"))


def rank_topics(counts: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 plus the number of the day's topics with a higher count.

    Ties share a rank and leave gaps. No tie-break is added on purpose.

    A window over a whole day would sort all of that day's topics in one
    task. The rank depends only on the count, so it is computed on the
    day's distinct count values instead: ``(day, count, topics)`` has at
    most sqrt(2 * mentions) rows per day (distinct counts add up to at most
    the day's mentions), and a running sum over it gives each count's rank.
    The ranks are joined back on ``(day, count)``; Spark broadcasts that
    table when its measured size is under the broadcast threshold, and
    adaptive skew handling splits a heavy ``(day, count)`` such as count 1.
    """
    levels = counts.groupBy("day", "count").agg(F.count(F.lit(1)).alias("_tied"))
    higher = Window.partitionBy("day").orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("day", "count", (F.coalesce(F.sum("_tied").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranks, ["day", "count"]).select(*counts.columns, "rank")


def top_topics_with_ties(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(day, topic, count, rank)`` with ``rank <= k``; a day may exceed k rows.

    With a literal ``k`` the day window gets a partial ``WindowGroupLimit``
    before its shuffle, so a day's task sees only each partition's leaders.
    """
    w = Window.partitionBy("day").orderBy(F.col("count").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def top_topics_exact(counts: DataFrame, k: int = 10, drop_empty: bool = False) -> DataFrame:
    """``(day, topic, count, position)``: exactly the first k per day.

    Order is count descending, then topic by code point, so ties at the
    limit are cut by name. ``drop_empty`` removes the empty topic first.
    """
    if drop_empty:
        counts = counts.where(F.col("topic") != "")
    w = Window.partitionBy("day").orderBy(F.col("count").desc(), F.col("topic").asc())
    return counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def nest_results(top: DataFrame) -> DataFrame:
    """``(day, result)`` with result items ``(topic, count)`` by count desc, topic.

    ``top`` is already partitioned by day after ranking, so nesting adds no
    shuffle.
    """
    items = F.sort_array(
        F.collect_list(F.struct((-F.col("count")).alias("order"), "topic", "count"))
    )
    return top.groupBy("day").agg(
        F.transform(items, lambda i: F.struct(i["topic"].alias("topic"), i["count"].alias("count"))).alias("result")
    )


def daily_mention_bag(records: DataFrame) -> DataFrame:
    """``(day, topics)``: all topics of a day's records, repeats kept, sorted.

    The bag is the output itself, so each day ends up in one row. Mentions
    are first counted per ``(day, topic)`` with a partial aggregate, so only
    distinct topics and their counts cross the shuffle (a name carried by a
    large share of all records becomes one pair); the sorted pairs are then
    expanded in one expression. A day whose records name nothing has an
    empty bag.
    """
    counts = records.select("day", F.explode_outer("topics").alias("topic")).groupBy("day", "topic").agg(F.count(F.lit(1)).alias("count"))
    pairs = F.sort_array(F.collect_list(F.when(F.col("topic").isNotNull(), F.struct("topic", "count"))))
    expanded = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["topic"], p["count"].cast("int"))))
    return counts.groupBy("day").agg(expanded.alias("topics"))


def topic_and_record_counts(records: DataFrame) -> DataFrame:
    """``(day, topic, n, records)``: a topic's mentions, and how many come first in their record.

    The ``records`` of a day add up to its number of records. Those that name
    nothing are counted under a null topic.
    """
    mentions = records.select("day", F.posexplode_outer("topics").alias("at", "topic"))
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    return mentions.groupBy("day", "topic").agg(F.count("topic").alias("n"), F.count_if(first).alias("records"))


def emerging_topics(per_topic: DataFrame, k: int = 10) -> DataFrame:
    """``(day, topic, count, previous_count, rise, rank)``: topics whose share of the records rose most.

    Takes the rows of ``topic_and_record_counts`` and compares each day with the
    calendar day before; days without one give no rows. Ranks compare
    ``count * previous_records - previous_count * records``, which orders a day
    like the difference of shares but is exact. A topic's own rows are one per
    day, so finding its previous count never gathers more than that.
    """
    totals = per_topic.groupBy("day").agg(F.sum("records").alias("records"))
    before = totals.select(F.date_add("day", 1).alias("day"), F.col("records").alias("previous_records"))
    by_topic = Window.partitionBy("topic").orderBy("day")
    previous = F.when(F.lag("day").over(by_topic) == F.date_sub("day", 1), F.lag("n").over(by_topic))
    counts = per_topic.where(F.col("topic") != "").select(
        "day", "topic", F.col("n").alias("count"), F.coalesce(previous, F.lit(0)).alias("previous_count")
    )
    count, last_count, records, last_records = (
        F.col(c).cast("decimal(18,0)") for c in ("count", "previous_count", "records", "previous_records")
    )
    risen = counts.join(totals.join(before, "day"), "day").withColumn("_gain", count * last_records - last_count * records)
    ranked = risen.where(F.col("_gain") > 0).withColumn(
        "rank", F.rank().over(Window.partitionBy("day").orderBy(F.col("_gain").desc()))
    )
    rise = F.col("count") / F.col("records") - F.col("previous_count") / F.col("previous_records")
    return ranked.where(F.col("rank") <= k).select("day", "topic", "count", "previous_count", rise.alias("rise"), "rank")


def daily_distinct_topics(records: DataFrame) -> DataFrame:
    """``(day, records, mentions, distinct_topics)`` per day with records.

    One pass: mentions collapse to ``(day, topic)`` with a partial aggregate,
    and all three figures follow from the same rows.
    """
    return topic_and_record_counts(records).groupBy("day").agg(
        F.sum("records").alias("records"), F.sum("n").alias("mentions"), F.count("topic").alias("distinct_topics")
    )


def approx_daily_distinct_topics(records: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``(day, distinct_topics_estimate)`` from a HyperLogLog++ sketch per day.

    Memory per day is fixed by ``relative_error`` (standard error), however
    many names a day holds; sketches merge across tasks. A day whose
    records name nothing counts 0.
    """
    mentions = records.select("day", F.explode_outer("topics").alias("topic"))
    return mentions.groupBy("day").agg(
        F.approx_count_distinct("topic", rsd=relative_error).cast("double").alias("distinct_topics_estimate")
    )
