"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import checkpointed


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) for pairs ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then its smaller ones. Each step groups
    and joins on the node, a node with very many neighbours is aggregated
    before the shuffle, and each round is stored, so a lost executor costs one
    round at most. Nodes without a partner are not returned.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = checkpointed(tidy(pairs))
    now = state(edges)
    while now[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = tidy(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select("b", "least").union(least.select("a", "least"))
        edges = checkpointed(tidy(smaller.toDF("a", "b")))
        before, now = now, state(edges)
        if now == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
