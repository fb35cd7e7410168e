"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.llm.packed import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``.  Large-star and small-star steps
    alternate until the links form stars: each connects neighbours to their
    smallest neighbour, so chains halve and hot nodes never gather their
    neighbours in one place.  Every round is stored, so a lost executor costs
    a part of one round.
    """
    tree = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # Large star: every larger neighbour of a node moves to its smallest neighbour.
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b")
        tree = stored(small.distinct(), "links")
