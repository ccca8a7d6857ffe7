"""Connected components of a graph by large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.llm.shared import materialize


def _star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it, itself included."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has ``a`` and ``b`` (long, no nulls). Returns ``node`` and
    ``component``, the smallest node reachable; nodes that are the smallest of
    their component are left out, and so are nodes without edges.

    A node with very many neighbours is no problem: its minimum is combined
    before the shuffle, and adaptive execution splits its part of the join.
    """
    stars = materialize(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while True:
        # large star, then small star: keep for each node its smaller neighbours and tie them to the smallest
        large = _star(stars).filter("a <> b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(F.col("m").alias("a"), F.when(F.col("a") == F.col("m"), F.col("b")).otherwise(F.col("a")).alias("b"))
        stars = materialize(small.filter("a <> b").distinct())
        # done when every node has one smaller neighbour that has none itself
        loose = stars.join(stars.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        many = stars.groupBy("b").count().filter("count > 1")
        if loose.isEmpty() and many.isEmpty():
            return stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
