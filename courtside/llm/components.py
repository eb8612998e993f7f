"""Connected components by alternating large-star and small-star steps.

Both steps move edges towards the smallest node that an end can see. Edges
never grow in number, no node's neighbours are gathered in one place, and the
graph becomes one star per component after a number of rounds that grows with
the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import attach_per_key
from courtside.workspace import cut_lineage


def _star(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and all v beside it."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return attach_per_key(edges, least, ["u"]).withColumn("m", F.least("u", "m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` have v < u."""
    found = _star(edges)
    return (
        found.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(found.select("u", F.col("m").alias("v")))
        .where("v < u")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node of ``edges``.

    ``edges`` has long columns u and v; loops, repeats, either direction and
    nulls are allowed. A node with no edge to another one is not returned.
    """
    current = cut_lineage(
        edges.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    seen = None
    while True:
        now = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct()
            )
        seen = now
        larger = _large_star(current).where("v < u").distinct()
        current = cut_lineage(_small_star(cut_lineage(larger)).distinct())
