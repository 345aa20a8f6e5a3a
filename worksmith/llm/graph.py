"""Connected components of an undirected graph held in a DataFrame.

Every round reconnects each node's neighbours to its smallest neighbour, first
the larger neighbours and then the smaller ones, until only stars around the
smallest node of each component are left.  The number of edges never grows,
and a node with very many neighbours costs one aggregated minimum plus a join
that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksmith.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the edge set, to see when a round changes nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node with an edge; ``component`` is its smallest reachable node.

    ``edges`` has the integer columns ``a`` and ``b``.  Loops, repeated edges
    and edges with a NULL end change nothing.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct()
    edges = stored(edges, "component-edges")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()

        nearest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(nearest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = moved.unionByName(nearest.withColumnRenamed("low", "b")).distinct()

        edges = stored(edges, "component-edges")
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
