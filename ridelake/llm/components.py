"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import shared_root


def _pairs(edges: DataFrame) -> DataFrame:
    """Each link once, as (high, low); self-links go."""
    return (
        edges.where("high <> low")
        .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    nearest = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return both.where("other > node").join(nearest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    nearest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(nearest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(nearest)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component).

    ``edges`` has two integer columns, ``high`` and ``low``, in any order.
    Alternating star contractions halve the distance to the component's smallest
    node in each pass, so passes grow with the logarithm of the longest chain.
    They run until a pass changes nothing; each is checkpointed.  Nodes without
    a link to another node are not in the result.
    """
    shared_root(edges.sparkSession)
    seen, current = None, _pairs(edges).checkpoint()
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct()
            )
        seen, current = state, _pairs(_small_star(_pairs(_large_star(current)))).checkpoint()
