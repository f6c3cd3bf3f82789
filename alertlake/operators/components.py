"""Connected components of a graph given as a table of edges.

Edges are drawn towards each node's least neighbour, in turns for larger and
for smaller neighbours, until only stars around each component's least node
are left. Long chains shrink by a factor a round. A node with very many
neighbours is never held by one task: its least neighbour is a map-side
combined aggregate, joined back with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.session import cut_lineage


def _towards_least(edges: DataFrame) -> DataFrame:
    """Draw each node's larger neighbours to the least of them and itself."""
    both = edges.unionByName(edges.select(F.col("least").alias("node"), F.col("node").alias("least")))
    least = both.groupBy("node").agg(F.min(F.least("node", "least")).alias("centre"))
    return both.join(least, "node").where("least > node").select(F.col("least").alias("node"), F.col("centre").alias("least"))


def _smaller_together(edges: DataFrame) -> DataFrame:
    """Draw each node and its smaller neighbours to the least of them."""
    centres = edges.groupBy("node").agg(F.min("least").alias("centre"))
    moved = edges.join(centres, "node").where("least > centre").select(F.col("least").alias("node"), F.col("centre").alias("least"))
    return moved.unionByName(centres.select("node", F.col("centre").alias("least"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``least``, the least node that it is connected with, for all
    nodes but the least ones themselves. Edges from a node to itself, repeated
    ones and ones with a NULL add nothing."""
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least"))
    edges, before = cut_lineage(edges.distinct()), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least")), F.sum(F.xxhash64("least", "node").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        edges, before = cut_lineage(_smaller_together(_towards_least(edges))), now
