"""Approximate statistics over player lines, with bounded error.

All use mergeable sketches or exact partial aggregates, so each task
summarises its rows before the shuffle and a team or player holding a large
share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ranking import top_k


def approx_distinct_players(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(team, lines, players): exact line count and a HyperLogLog++ estimate of
    distinct non-null player names per team (relative standard deviation ``rsd``)."""
    return lines.groupBy("team").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("player", rsd).cast("double").alias("players"),
    )


def approx_points_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(team, n, p50, p90) of non-null points per team.

    ``percentile_approx`` keeps a mergeable quantile summary per team; each
    answer is a value of the group whose rank is within n/accuracy of the
    exact rank.
    """
    scored = lines.where(F.col("points").isNotNull())
    agg = scored.groupBy("team").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("points", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "team",
        F.col("n").cast("long"),
        F.get("q", 0).cast("int").alias("p50"),
        F.get("q", 1).cast("int").alias("p90"),
    )


def approx_top_scorers(lines: DataFrame, k: int = 20) -> DataFrame:
    """(rank, player, est_points): the k named players with most total points.

    Totals come from an exact sum with map-side partial aggregation (no
    larger than a sketch per task), then a distributed top-k; the estimate is
    therefore exact, well inside any error bound.
    """
    # A named player whose points are all null totals 0 (a sum over nothing).
    totals = (
        lines.where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(
            F.coalesce(F.sum(F.col("points").cast("long")), F.lit(0)).cast("double").alias("est_points")
        )
    )
    order = [F.col("est_points").desc(), F.col("player").asc()]
    return top_k(totals, order, k).select("rank", "player", "est_points")
