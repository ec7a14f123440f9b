"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.frames import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link: node, component.

    ``links`` holds pairs of integers (a, b).  Each round hangs every node's larger
    neighbours, and then its smaller ones, under the smallest neighbour, until only
    stars are left.  The rounds grow with the logarithm of the longest path, and no
    step gathers a component.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    pairs = materialise(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        hung = stars.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        new = materialise(hung.where("a <> b").distinct(), "links")
        state = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
        if new.agg(*state).first() == pairs.agg(*state).first():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(new.select("b", "b").distinct().toDF("node", "component"))
        pairs = new
