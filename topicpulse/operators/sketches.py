"""Heavily mentioned topics from small mergeable summaries.

A day's summary is one of Spark's frequent-items sketches
(``approx_top_k_accumulate``) with its number of mentions. Sketches of any
days add up to one of the same size (``approx_top_k_combine``). An estimate is
never below the true count, and above it by at most 3.5 / map size of the
mentions; topics with fewer than twice that many may be missing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.daily import top_topics_with_ties
from topicpulse.operators.mentions import explode_topics
from topicpulse.session import staged


def _map_size(eps: float) -> int:
    """Size of a sketch whose estimates are off by at most half of ``eps``."""
    return 1 << math.ceil(math.log2(7 / eps))


def _tracked(eps: float) -> int:
    """Topics a sketch counts exactly; Spark sizes its map by them."""
    return _map_size(eps) * 3 // 4


def daily_summaries(records: DataFrame, eps: float = 0.001) -> DataFrame:
    """``(day, mentions, sketch)``: one summary of bounded size for each day with records.

    Built in one pass and combined in every task before the shuffle.
    """
    mentions = records.select("day", F.explode_outer("topics").alias("topic"))
    sketch = F.expr(f"approx_top_k_accumulate(topic, {_tracked(eps)})")
    return mentions.groupBy("day").agg(F.count("topic").alias("mentions"), sketch.alias("sketch"))


def _estimated(summaries: DataFrame, k: int, eps: float) -> DataFrame:
    """Adds ``topics`` (item, count), ``kth`` (count of the k-th, or of the last) and ``off`` (largest error)."""
    found = F.filter(F.expr(f"approx_top_k_estimate(sketch, {_tracked(eps)})"), lambda e: e["item"].isNotNull())
    counts = F.sort_array(F.transform("topics", lambda e: e["count"]), asc=False)
    return (
        summaries.withColumn("topics", found)
        .withColumn("kth", F.get(counts, F.least(F.lit(k), F.size("topics")) - 1))
        .withColumn("off", F.col("mentions") * (3.5 / _map_size(eps)))
    )


def heavy_topics(summaries: DataFrame, key: str, k: int = 10, eps: float = 0.001) -> DataFrame:
    """``(key, topic, count_estimate)`` from summaries ``(key, mentions, sketch)``.

    Holds every topic as frequent as the k-th and none that has ``eps`` of the
    mentions less. Estimates are off by less than that, too.
    """
    estimated = _estimated(summaries, k, eps)
    chosen = F.filter("topics", lambda e: e["count"] >= F.col("kth") - F.col("off"))
    rows = estimated.select(key, F.explode(chosen).alias("e"))
    return rows.select(key, F.col("e.item").alias("topic"), F.col("e.count").alias("count_estimate"))


def _too_flat(k: int, eps: float) -> Column:
    """Whether one of the first k topics could be missing from the estimates."""
    return (F.col("mentions") > _tracked(eps)) & ((F.size("topics") < k) | (F.col("kth") <= 2 * F.col("off")))


def daily_heavy_topics(records: DataFrame, k: int = 10, eps: float = 0.001) -> DataFrame:
    """``(day, topic, count_estimate)``: the heavy topics of each day.

    Days so flat that their k-th topic could be missing from the summary are
    counted exactly. Days without topics have no rows.
    """
    summaries = staged(records.sparkSession, daily_summaries(records, eps), "daily-summaries")
    flat = _estimated(summaries, k, eps).where(_too_flat(k, eps)).select("day")
    sketched = heavy_topics(summaries.join(flat, "day", "left_anti"), "day", k, eps)
    if flat.isEmpty():
        return sketched
    counted = explode_topics(records.join(flat, "day", "left_semi"), "day").groupBy("day", "topic").agg(F.count(F.lit(1)).alias("count"))
    exact = top_topics_with_ties(counted, k)
    return sketched.unionByName(exact.select("day", "topic", F.col("count").alias("count_estimate")))


def period_summaries(summaries: DataFrame, days: int = 7, eps: float = 0.001) -> DataFrame:
    """``(last_day, mentions, sketch)``: for each summarised day, the ``days`` calendar days that end with it."""
    ends = summaries.select(F.col("day").alias("last_day"))
    spread = summaries.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"), "*")
    spread = spread.select(F.date_add("day", F.col("later")).alias("last_day"), "mentions", "sketch").join(ends, "last_day", "left_semi")
    sketch = F.expr(f"approx_top_k_combine(sketch, {_tracked(eps)})")
    return spread.groupBy("last_day").agg(F.sum("mentions").alias("mentions"), sketch.alias("sketch"))
