"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.steps import saved, spread_join


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two integer columns; direction, repeats, self-links and
    links with a missing end don't matter.  Returns ``(node, component)`` for
    every node but the components' smallest ones; no links give no rows.
    Each round hangs the larger neighbours of every node on its smallest one,
    then the smaller neighbours; the rounds end when the links stay the same,
    after about the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct())
    edges, before = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select("node", F.col("to").alias("component"))
        before = state
        edges = saved(_smaller_to_least(_larger_to_least(edges)), "links")


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return (spread_join(both, least, "node", by="to").where("to > node")
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = (spread_join(edges, least, "node", by="to").where("to > least")
             .select(F.col("to").alias("node"), F.col("least").alias("to")))
    return moved.unionByName(least.select("node", F.col("least").alias("to"))).distinct()
