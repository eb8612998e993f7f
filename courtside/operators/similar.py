"""Players compared by their statistical profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.stats import missed_field_goals, missed_free_throws
from courtside.operators.neighbours import CELL, nearest_points
from courtside.workspace import cut_lineage

MEASURES = {
    "points": F.col,
    "reb_total": F.col,
    "assists": F.col,
    "steals": F.col,
    "blocks": F.col,
    "turnovers": F.col,
    "fg_missed": lambda _: missed_field_goals(),
    "ft_missed": lambda _: missed_free_throws(),
}


def player_profiles(lines: DataFrame) -> DataFrame:
    """player, vector: eight means per line, each in units of its spread over all players.

    Means skip nulls; players without any value of a measure are left out, as is a
    measure that is the same for all. Names are compared exactly.
    """
    means = cut_lineage(
        lines.where("player IS NOT NULL")
        .groupBy("player")
        .agg(*(F.avg(value(name)).alias(name) for name, value in MEASURES.items()))
        .dropna()
    )
    spread = means.agg(
        *(F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias(m) for m in MEASURES)
    ).first()
    used = [F.col(m) / F.lit(spread[m]) for m in MEASURES if spread[m]]
    return means.select("player", F.array(*(used or [F.lit(0.0)])).alias("vector"))


def similar_players(lines: DataFrame, k: int = 5, cell_size: int = CELL) -> DataFrame:
    """player, rank, similar_player, distance: the ``k`` players nearest to each one.

    Ties are ordered by name. Players with the same profile are one point of the
    search, which carries the first of their names, so however many share a profile
    they are never compared with each other.
    """
    players = cut_lineage(player_profiles(lines))
    order = Window.partitionBy("vector").orderBy("player")
    named = players.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    points = cut_lineage(
        named.groupBy("vector").agg(
            F.min("player").alias("point"), F.sort_array(F.collect_list("player")).alias("names")
        )
    )
    near = nearest_points(points, k, cell_size)
    others = near.join(points.select(F.col("point").alias("neighbour"), "names"), "neighbour").select(
        "point", "distance", "names"
    )
    own = points.select("point", F.lit(0.0).alias("distance"), "names")
    candidates = (
        own.unionByName(others)
        .select("point", "distance", F.explode("names").alias("similar_player"))
        .groupBy("point")
        .agg(F.sort_array(F.collect_list(F.struct("distance", "similar_player"))).alias("found"))
    )
    by_profile = points.select("point", "vector").join(candidates, "point")
    # One more than asked for, since a player may be among the first of its profile.
    listed = players.join(by_profile, "vector").select(
        "player",
        F.posexplode(F.slice(F.filter("found", lambda c: c["similar_player"] != F.col("player")), 1, k)),
    )
    return listed.select(
        "player",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "col.similar_player",
        "col.distance",
    )


_PROFILE_SQL = """
means AS (
    SELECT player, [avg(points), avg(reb_total), avg(assists), avg(steals), avg(blocks), avg(turnovers),
                    avg(fg2_att + fg3_att - fg2_made - fg3_made), avg(ft_att - ft_made)] AS m
    FROM player_box WHERE player IS NOT NULL GROUP BY player
), complete AS (
    SELECT player, unnest(m) AS value, unnest(range(8)) AS measure FROM means
    WHERE list_count(m) = 8
), scaled AS (
    SELECT player, measure,
           CASE WHEN min(value) OVER w = max(value) OVER w THEN 0
                ELSE value / stddev_pop(value) OVER w END AS value
    FROM complete WINDOW w AS (PARTITION BY measure)
), profiles AS (
    SELECT player, list(value ORDER BY measure) AS v FROM scaled GROUP BY player
)"""

SIMILAR_PLAYERS_SQL = f"""
WITH {_PROFILE_SQL}, pairs AS (
    SELECT a.player, b.player AS similar_player, list_distance(a.v, b.v) AS distance
    FROM profiles a JOIN profiles b ON a.player <> b.player
)
SELECT player, CAST(row_number() OVER (PARTITION BY player ORDER BY distance, similar_player) AS INTEGER) AS rank,
       similar_player, distance
FROM pairs
QUALIFY rank <= 5
"""
