"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of the undirected edges ``(a, b)`` the smallest node it can reach: ``(node, component)``.

    Each round hangs the larger neighbours of every node on its smallest neighbour, then
    does the same with the smaller ones, until every component is a star.  The rounds grow
    with the logarithm of the nodes.  Minima are combined before the shuffle and each node
    takes part in plain joins, so a node with very many edges is split like any skewed join key.
    Edges with a null end and loops are ignored; an empty table has no components.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    seen = _state(stars)
    while seen[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        before, seen = seen, _state(stars)
        if seen == before:
            break
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(stars.select(F.col("low").alias("node"), F.col("high").alias("next")))
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    moved = both.join(least, "node").where("next > node")
    return moved.select(F.col("next").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
