"""Connected components of a graph given as links, by rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``a`` or ``b`` of ``links``.

    Each round replaces links by links to the smallest neighbour, first of the larger and then of the smaller
    neighbours, until nothing changes; the number of rounds grows with the logarithm of the longest chain.
    Minima are taken per task before the shuffle, so a node with very many links does not slow its task.
    Lineage is cut by ``checkpoint`` after every round. Links of an id with itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # The row of the smallest neighbour stands for the id itself, so one pass over the links gives every new one.
        large = both.join(least, "a").where("b > a or b = m").select(F.greatest("a", "b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = small.distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.explode(F.array("a", "b")).alias("id"), F.col("b").alias("component")).distinct()
