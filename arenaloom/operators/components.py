"""Connected components of a large undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every node of ``edges`` the smallest node that it is linked to, directly or not.

    ``edges`` has one undirected link per row in columns ``a`` and ``b`` of one orderable type.
    Links with a null end and links of a node to itself are ignored, and repeated links count
    once.  Returns (node, component), one row per node that has a link to another node.

    Each step hangs every node's neighbours under the smallest of them, so a chain shrinks to a
    star in a logarithmic number of steps and the number of links never grows.  Every step is
    written to the checkpoint folder: a lost executor repeats one step at most.
    """
    links = (
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where("hi > lo")
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .distinct()
        .checkpoint()
    )
    state = _digest(links)
    while True:
        links = _hang_smaller(_hang_larger(links)).checkpoint()
        now = _digest(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return (
        both.join(least, "u")
        .where("v > u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", "m")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a step changed anything."""
    total = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
