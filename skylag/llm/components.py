"""Connected components of a graph given as an edge table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.session import write_and_reread


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node with an edge to another.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour.  The number of
    rounds grows with the logarithm of the graph's size.  Minimums are
    pre-aggregated in every task, and the joins let adaptive execution split a
    node with very many edges.  Each round is written to the shared checkpoint
    folder, so a lost executor costs one round at most.  Edges with a NULL end
    and edges from a node to itself are ignored.
    """
    a, b = F.col(left), F.col(right)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links, _ = write_and_reread(links, "links")
    before = None
    while (state := _signature(links)) != before:
        before = state
        links, _ = write_and_reread(_smaller_to_least(_larger_to_least(links)), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least of the node and its neighbours."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    # links hold the larger end in u, so a node's larger neighbours are the u of the rows it ends.
    return links.join(least, F.col("v") == F.col("w")).select("u", F.col("m").alias("v")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least.withColumnRenamed("u", "w"), F.col("u") == F.col("w")).filter("v <> m").select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    return moved.union(least).distinct()


def _signature(links: DataFrame) -> tuple:
    """A count and an order-free checksum of the links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
