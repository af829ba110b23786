"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import cut_lineage, release


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for nodes with an edge.

    ``edges`` has ``a`` and ``b`` of one orderable type. Large-star and small-star
    steps alternate: each node's neighbours are tied to the smallest of them, so
    that components shrink to stars in a number of steps that grows with the
    logarithm of their size. Nodes with very many neighbours are safe: minima are
    combined before they are shuffled, and joins can be split.
    """
    first = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    current = cut_lineage(first.where("u <> v").distinct())
    before = None
    while (state := _state(current)) != before:
        before = state
        following = cut_lineage(_small_star(_large_star(current)))
        release(current)
        current = following
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Differs, but for hash collisions, when the edges do."""
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is tied to the smallest neighbour (or the node)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    tied = both.where("v > u").join(least, "u")
    return tied.select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    tied = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
