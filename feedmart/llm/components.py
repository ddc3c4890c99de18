"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``): the smallest node it can reach.

    Each turn hangs every node's larger neighbours on its smallest neighbour,
    then every node's smaller neighbours likewise; long chains shrink by a
    factor each turn. Links are regrouped with partial minimums and joins, so a
    node with very many links is not collected. Loops and repeated links are
    ignored; nodes without links to others are absent.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(smallest.where("low < a").select("a", F.col("low").alias("b")))
                 .where("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.select("a", F.col("low").alias("b"))).where("a > b").distinct())
        after = stored(small, "links")
        # Every node hangs on one root that hangs on nothing: the stars are final.
        loose = after.join(after.select(F.col("a").alias("b")), "b", "left_semi")
        many = after.groupBy("a").count().where("count > 1")
        links = after
        if loose.isEmpty() and many.isEmpty():
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
