"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ..session import materialize


def _to_smallest(arcs: DataFrame) -> DataFrame:
    """Each arc (node, other) with ``low``, the smallest of the node and its others.

    The smallest is a grouped minimum joined back. The join key is an equivalent
    of the node, not the node itself: both sides are then exchanged for the join,
    and Spark can split the arcs of a node with very many neighbours.
    """
    whole = isinstance(arcs.schema["node"].dataType, IntegralType)

    def key(node: Column) -> Column:
        return F.bitwise_not(node) if whole else F.array(node)

    low = (arcs.groupBy("node").agg(F.min("other").alias("low"))
           .select(key(F.col("node")).alias("_k"), F.least("node", "low").alias("low")))
    return arcs.withColumn("_k", key(F.col("node"))).join(low, "_k").drop("_k")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node of every linked node, as (node, root).

    ``links`` holds undirected pairs of ids of any type that can be ordered;
    order, repeats, self links and NULLs do not matter. Nodes without a link to
    another node are left out.

    Large-star steps tie every larger neighbour of a node to its smallest
    neighbour, small-star steps do so for the smaller ones. The links become
    one star per component after a number of rounds that grows with the
    logarithm of the component's diameter; each round is checkpointed.
    """
    edges = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    seen = _signature(edges)
    while seen[0]:
        both = edges.union(edges.select("other", "node"))
        large = (_to_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        small = _to_smallest(large)
        edges = materialize(
            small.select("node", F.col("low").alias("other"))
            .union(small.where("other != low").select("other", "low")).distinct())
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    return edges.select("node", F.col("other").alias("root"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
