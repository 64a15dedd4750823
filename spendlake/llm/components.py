"""Connected components of links between rows, for groups of any size.

Links are rewired in turns: each node's larger neighbours are linked to its smallest
neighbour, then its smaller ones are. Every turn keeps the components, and after few
turns each node is linked to the smallest node of its component alone. Links stay
in tables in the shared folder, so a lost executor costs one turn at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.session import stage


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(least.select("a", F.col("low").alias("b")))
            .filter("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns ``a`` and ``b``).

    The component is its smallest node. Links of a node to itself and repeated
    links change nothing; nodes without links are absent.
    """
    links = stage(links.filter("a <> b").select("a", "b").distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(links)
    while before[0]:
        links = stage(_to_smaller(_to_larger(links)))
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
