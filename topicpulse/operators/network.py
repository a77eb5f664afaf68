"""The network of names that records mention together.

Two names are linked by every record that has both. A name's score is the
chance to find a walker there who moves along a random link, weighted by the
number of records, and now and then starts afresh at any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.session import staged

#: Share of steps that follow a link; the others start afresh.
FOLLOW = 0.85


def name_links(records: DataFrame) -> DataFrame:
    """``(name, partner, weight)``: linked names, each link in both directions.

    A record's names are sorted and each is paired with those after it. Pairs are
    counted before the shuffle, so frequent ones leave a task once.
    """
    names = F.sort_array(F.filter("topics", lambda t: t != ""))
    left = records.select(names.alias("names")).select("names", F.posexplode("names").alias("at", "a"))
    later = F.slice("names", F.col("at") + 2, F.size("names"))
    pairs = left.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))
    ways = F.array(*[F.struct(F.col(x).alias("name"), F.col(y).alias("partner")) for x, y in ("ab", "ba")])
    return pairs.select("weight", F.inline(ways)).select("name", "partner", "weight")


def network_scores(spark: SparkSession, links: DataFrame, error: float = 0.0005) -> DataFrame:
    """``(name, partners, score)`` for every linked name; scores add up to 1.

    ``links`` is read in every step and should be a written table. Each step
    passes the scores along the links once and combines the outcome with the
    scores before it (Chebyshev's iteration, which needs about a third of the
    steps of plain repetition). Links weigh the same in both directions, so no
    score is further off than its links' weight times the largest change per
    weight, over ``1 - FOLLOW``. The steps end when that is within ``error`` of
    every score.
    """
    names = links.groupBy("name").agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("total"))
    names = staged(spark, names, "network-names")
    size, weight = names.agg(F.count(F.lit(1)), F.sum("total")).first()
    if not size:
        return names.select("name", "partners", F.lit(0.0).alias("score"))
    restart = (1 - FOLLOW) / size
    state = names.withColumn("score", restart + FOLLOW * F.col("total") / weight).withColumn("before", F.lit(0.0))
    boost = 1.0
    while True:
        shares = state.select(F.col("name").alias("partner"), (F.col("score") / F.col("total")).alias("share"))
        passed = links.join(shares, "partner").groupBy("name").agg(F.sum(F.col("weight") * F.col("share")).alias("passed"))
        moved = state.join(passed, "name").withColumn("moved", restart + FOLLOW * F.col("passed"))
        state = staged(
            spark,
            moved.select(
                "name",
                "partners",
                "total",
                "moved",
                (F.abs(F.col("moved") - F.col("score")) / F.col("total")).alias("change"),
                (boost * (F.col("moved") - F.col("before")) + F.col("before")).alias("next"),
                F.col("score").alias("before"),
            ).withColumnRenamed("next", "score"),
            "network-scores",
        )
        change, reach = state.agg(F.max("change"), F.max(F.col("total") / F.col("moved"))).first()
        if change * reach <= error * (1 - FOLLOW):
            return state.select("name", "partners", F.col("moved").alias("score"))
        boost = 1 / (1 - FOLLOW**2 / 2) if boost == 1.0 else 1 / (1 - FOLLOW**2 * boost / 4)
