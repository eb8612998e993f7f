"""Players sorted into roles by what they do on court."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.similar import player_profiles
from courtside.workspace import cut_lineage

ROLES = 5
# k-means ends in a local optimum, so the best of several starts is taken.
STARTS = 8


def player_roles(lines: DataFrame, roles: int = ROLES, starts: int = STARTS) -> DataFrame:
    """player, role: players with similar profiles share one of ``roles`` numbers from 1.

    Profiles are those of ``player_profiles``, grouped by k-means. Players with equal
    profiles count as one weighted point and always share a role. With no more
    different profiles than roles, each is a role of its own.
    """
    players = cut_lineage(player_profiles(lines))
    points = cut_lineage(
        players.groupBy("vector").agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .withColumn("features", array_to_vector("vector"))
    )
    if points.limit(roles + 1).count() <= roles:
        grouped = points.withColumn("group", F.col("vector"))
    else:
        trials = (
            KMeans(k=roles, weightCol="weight", predictionCol="group", maxIter=300, tol=1e-6, seed=seed).fit(points)
            for seed in range(starts)
        )
        grouped = min(trials, key=lambda model: model.summary.trainingCost).transform(points)
    # At most one row per role reaches the window.
    numbers = grouped.select("group").distinct().select(
        "group", F.row_number().over(Window.orderBy("group")).cast("int").alias("role")
    )
    found = grouped.join(F.broadcast(numbers), "group").select("vector", "role")
    return players.join(found, "vector").select("player", "role")
