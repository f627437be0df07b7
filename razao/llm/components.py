"""Connected components of a large graph, from its edges alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with its smallest reachable node.

    Large-star and small-star steps (Kiveris et al., 2014) take turns: each
    hangs neighbours onto the smallest node known, so the number of edges never
    grows and the rounds follow the logarithm of the longest path. Returns
    ``node`` and ``component`` for every node that has an edge to another.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = stars.checkpoint(), None
    while True:
        mark = tuple(stars.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = mark
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        stars = large.join(least, "a").select(
            F.explode(F.array(
                F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                F.struct(F.col("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.*").filter("a <> b").distinct().checkpoint()
