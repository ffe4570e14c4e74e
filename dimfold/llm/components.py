"""Connected components of a graph given as a table of edges, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.tables import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``m``, the least neighbour of ``a`` or ``a`` itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return edges.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    near = _with_least(edges)
    ends = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return ends.filter("a > b").distinct()


def connected_components(edges: DataFrame, source: str, target: str, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of an edge.

    Alternates large-star and small-star steps until every component is a star around its
    smallest node.  Each step is a map-side combined minimum and a join, so a node with very many
    edges is spread over tasks; each round's edges are written to the shared folder.  Edges with
    a null end and loops are ignored; a graph without edges gives an empty result.
    """
    stars = materialize(
        edges.select(F.greatest(source, target).alias("a"), F.least(source, target).alias("b"))
        .filter(F.col(source).isNotNull() & F.col(target).isNotNull()).filter("a > b").distinct(), "edges")
    for _ in range(max_rounds):
        stars = materialize(_small_star(_large_star(stars)), "edges")
        roles = stars.select(F.col("a").alias("node"), F.lit(1).alias("outer")).unionAll(stars.select("b", F.lit(0)))
        # Settled: every outer node has one edge and is no other node's centre.
        mixed = roles.groupBy("node").agg(F.sum("outer").alias("edges"), F.min("outer").alias("least"))
        if mixed.filter("edges > 1 or (edges = 1 and least = 0)").isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
