"""Connected components by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.session import staged


def connected(links: DataFrame, job: str) -> DataFrame:
    """(node, root) for every node in ``links`` (columns a and b): root is the component's smallest node.

    Each turn first points all larger neighbours of a node to its smallest
    neighbour, then all its smaller ones (large star and small star). The
    number of links never grows, the number of turns grows with the logarithm
    of a component's size, and each turn ends in a written table. Nodes may be
    of any type that can be ordered.
    """
    spark = links.sparkSession
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = staged(spark, links.distinct(), job), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = staged(spark, large, job)
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        rest = large.join(smallest, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(spark, rest.union(smallest).distinct(), job)
