"""Connected components of a graph given as links between 64-bit node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.session import shared_dir


def fingerprint(links: DataFrame) -> tuple:
    """The number of links and a sum over their hashes: two numbers that change with them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from each node of ``links`` (``a, b``).

    Each round ties every node's neighbours to the smallest of them, first towards smaller nodes
    only and then towards all, until the links form stars. Rounds grow with the logarithm of the
    longest path, and the number of links never grows. Each round is checkpointed in the shared
    folder, so a lost executor costs no earlier round.
    """
    shared_dir(links.sparkSession)
    edges = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b")).distinct().checkpoint())
    while True:
        # Towards all: link the larger neighbours of every node to its smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"),
                                                              F.col("least").alias("b")).distinct())
        # Towards smaller nodes: link these neighbours, and the node, to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"),
                                               F.col("least").alias("b"))
                 .filter("a <> b").distinct().checkpoint())
        if fingerprint(small) == fingerprint(edges):
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                small.select("b", "b").distinct())
        edges = small
