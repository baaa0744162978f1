"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.shared import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Move each link (node, other) from its node to the smallest of the node's neighbourhood."""
    smallest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    return links.join(smallest, "node").select("node", "other", F.least("node", "lowest").alias("lowest"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node's component after its smallest member.

    ``links`` holds pairs (a, b) of bigint nodes in either order. Returns
    (node, root) for every node with a link to another one. Each pass hangs
    a node's larger neighbours, then its smaller ones, on the smallest
    neighbour; chains halve, so the passes grow with the logarithm of the
    longest chain. A node's neighbours are never gathered: the smallest is
    an aggregate that is joined back.
    """
    current = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                     .distinct(), "links")
    before = _state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_toward_smallest(both).filter("other > node")
                 .select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct())
        small = _toward_smallest(large)
        current = stored(small.select("node", F.col("lowest").alias("other"))
                         .unionByName(small.filter("other <> lowest")
                                      .select(F.col("other").alias("node"), F.col("lowest").alias("other")))
                         .distinct(), "links")
        now = _state(current)
        if now == before:
            break
        before = now
    return (current.select("node", F.col("other").alias("root"))
            .unionByName(current.select(F.col("other").alias("node"), F.col("other").alias("root"))).distinct())
