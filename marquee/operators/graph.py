"""Connected components of linked records, for graphs of any shape and size.

Each round makes two passes over the links.  The first points every record's larger
neighbours at its smallest one, the second does the same for its smaller
neighbours.  Both halve the length of chains, so the number of rounds grows with
the logarithm of the longest chain.  Smallest neighbours are found by grouped
minimums, which aggregate before they shuffle: a record with very many links is
reduced inside each task first.  Links are checkpointed every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import storage_root


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that ``links`` (a, b) joins to another.

    ``component`` is the smallest node that can be reached.  Links have no
    direction; those from a node to itself or to null say nothing.
    """
    storage_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, state = _settled(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        upper = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        smallest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars, now = _settled(lower.union(smallest).distinct())
        if now == state:
            break
        state = now
    hubs = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hubs)


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links behind a checkpoint, and a fingerprint of them as a set."""
    links = links.checkpoint(eager=True)
    mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    return links, tuple(mark.first())


def token_components(membership: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node connected to it through shared tokens.

    ``membership`` has columns (node, token); ``nodes`` has column (node) and
    may hold nodes without tokens, which form components of one.
    """
    known = membership.select("node", "token").join(nodes.select("node").distinct(), "node")
    hubs = known.groupBy("token").agg(F.min("node").alias("b"))
    found = link_components(known.join(hubs, "token").select(F.col("node").alias("a"), "b"))
    return nodes.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
