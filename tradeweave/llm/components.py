"""Connected components of a large graph, by rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeweave.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. The result
    has ``node`` and ``root``, one row per node that has a link. Each round
    moves every node's links to the smallest neighbour known (first among larger
    neighbours, then among smaller ones), which ends in one star per component
    after a number of rounds that grows with the logarithm of its size. Minima
    are aggregated before they are shuffled; no node's neighbours are ever
    gathered in one place.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Minima are written, so that Spark can split the links of a large component's centre.
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "least-neighbours")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        small = large.join(least, "a")
        moved = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        after = stored(moved.where("a <> b").distinct(), "links")
        if not after.exceptAll(edges).limit(1).count() and after.count() == edges.count():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        edges = after
