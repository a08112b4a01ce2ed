"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Links the neighbours of each node, and the node itself, to the least of them."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    near = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return near.union(least.select("node", F.col("least").alias("other"))).where("node != other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The columns node and root for every node but the roots: root is the least node that it can reach.

    `edges` has two columns of one comparable type, in any direction; loops, repeats and nulls don't matter. Rounds of
    linking larger neighbours, then smaller ones, to the least turn every component into a star. Each round writes its
    links, so lineage stays short.
    """
    one, two = edges.columns
    links = edges.select(F.greatest(one, two).alias("node"), F.least(one, two).alias("other"))
    links = stored(links.where("node != other").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("root"))
        before = state
        both = links.union(links.select("other", "node"))
        larger = both.join(both.groupBy("node").agg(F.min("other").alias("least")), "node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other"), F.col("node").alias("centre")
        )
        larger = larger.where("node > centre").select("node", "other")
        links = stored(_to_least(larger), "links")
