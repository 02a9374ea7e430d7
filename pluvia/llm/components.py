"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.tables import discard, written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _to_minimum(pairs: DataFrame) -> DataFrame:
    """Each (node, neighbour) row with ``low``, the smallest of the node and all its neighbours.

    The minimum is aggregated before the shuffle and joined back, so a hub
    with very many neighbours is split like any skewed join.
    """
    low = pairs.groupBy("node").agg(F.min("neighbour").alias("low"))
    return pairs.join(low.select("node", F.least("node", "low").alias("low")), "node")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest node reachable.

    Direction, repeated edges and self-loops do not matter; edges with a
    null end are ignored, and an edge table without rows gives none.  Large-star
    and small-star steps alternate until the edges form one star per
    component; their number grows with the logarithm of the node count.
    Each step is written out, so nothing is recomputed after a loss.
    """
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    nodes = ends.select(F.col("x").alias("node")).union(ends.select("y")).distinct()
    stars = written(
        ends.where("x <> y").select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo")).distinct(),
        "component-edges",
    )
    before = _state(stars)
    while before[0]:
        both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("neighbour")).union(stars.select("lo", "hi"))
        large = _to_minimum(both).where("neighbour > node").select(F.col("neighbour").alias("hi"), F.col("low").alias("lo"))
        down = large.distinct().select(F.col("hi").alias("node"), F.col("lo").alias("neighbour"))
        small = _to_minimum(down).select(
            F.explode(F.array(F.struct(F.col("node").alias("hi"), F.col("low").alias("lo")),
                              F.struct(F.col("neighbour").alias("hi"), F.col("low").alias("lo")))).alias("e")
        ).select("e.hi", "e.lo").where("hi <> lo")
        last, stars = stars, written(small.distinct(), "component-edges")
        discard(last)
        after = _state(stars)
        if after == before:
            break
        before = after
    return nodes.join(stars.select(F.col("hi").alias("node"), "lo"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("component")
    )
