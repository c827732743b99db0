"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: every node passes the smallest node in its
neighbourhood on to its neighbours, until each component is a star around its smallest node.
The number of steps grows with the logarithm of the longest chain, the edge table never grows, and
no neighbourhood is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropspark.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` as ``hi > lo``: link every larger neighbour of a node to its smallest one."""
    both = edges.unionAll(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    others = edges.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return others.unionAll(least.toDF("hi", "lo")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge table with two columns of one type.

    ``component`` is the smallest node reachable.  Self-links and rows with a null are ignored,
    direction and repetition do not matter.
    """
    a, b = edges.columns
    edges = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    edges, before = materialize(edges, "edges"), None
    while True:
        # Unchanged edges: the same number of rows with the same sum of hashes.
        state = edges.agg(F.count("hi"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        edges, before = materialize(_small_star(_large_star(edges)), "edges"), state
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.toDF("node", "component").unionAll(roots)
