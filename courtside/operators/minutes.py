"""Playing time: each player's share of their team's, and totals that can't be right."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.cells import minutes_to_seconds

# Five players for 40 minutes, and for 5 more in every overtime, in seconds.
REGULAR = 12_000
OVERTIME = 1_500


def player_minutes_share(lines: DataFrame, totals: DataFrame) -> DataFrame:
    """Seconds of every distinct player line and their share of the team's in that game.

    Columns: game_id, team, jersey, player, seconds, team_seconds (of all the
    team's lines), share, totals_seconds (the longest time the team's totals rows
    state) and totals_wrong: whether any of those rows states a time that no game
    can have, or none; null without such a row. Teams are matched by exact name, a
    null one to null. A share is null without playing time to divide.
    """
    seconds = minutes_to_seconds(F.col("minutes"))
    # Whole rows are only shuffled to find the repeated ones. What is left of them is
    # dealt out by game once, for the sums and for the join.
    played = (
        lines.dropDuplicates()
        .select("game_id", "team", "jersey", "player", seconds.alias("seconds"))
        .repartition("game_id")
        .withColumn("team_seconds", F.sum("seconds").over(Window.partitionBy("game_id", "team")))
    )
    extra = F.col("stated") - REGULAR
    possible = F.coalesce((extra >= 0) & (extra % OVERTIME == 0), F.lit(False))
    # Neither the longest time nor a wrong one depends on how often a row is stored.
    stated = (
        totals.select("game_id", "team", seconds.alias("stated"))
        .groupBy("game_id", "team")
        .agg(F.max("stated").cast("long").alias("seconds"), F.bool_or(~possible).alias("wrong"))
        .groupBy("game_id")
        .agg(F.collect_list(F.struct("team", "seconds", "wrong")).alias("teams"))
    )
    own = F.get(F.filter("teams", lambda t: t["team"].eqNullSafe(F.col("team"))), 0)
    share = F.when(F.col("team_seconds") > 0, F.col("seconds") / F.col("team_seconds"))
    return played.join(stated, "game_id", "left").select(
        "game_id", "team", "jersey", "player", "seconds", "team_seconds",
        share.alias("share"), own["seconds"].alias("totals_seconds"), own["wrong"].alias("totals_wrong"),
    )


_SECONDS_SQL = """CASE WHEN regexp_full_match(minutes, '[0-9]+:[0-5][0-9]')
    THEN TRY_CAST(TRY_CAST(split_part(minutes, ':', 1) AS BIGINT) * 60
                  + CAST(split_part(minutes, ':', 2) AS BIGINT) AS INTEGER) END"""

PLAYER_MINUTES_SHARE_SQL = f"""
WITH played AS (
    SELECT game_id, team, jersey, player, {_SECONDS_SQL} AS seconds FROM (SELECT DISTINCT * FROM player_box)
), stated AS (
    SELECT game_id, team, max(s) AS totals_seconds,
           bool_or(s IS NULL OR s < 12000 OR (s - 12000) % 1500 <> 0) AS totals_wrong
    FROM (SELECT game_id, team, CAST({_SECONDS_SQL} AS BIGINT) AS s FROM (SELECT DISTINCT * FROM team_box))
    GROUP BY ALL
), summed AS (
    SELECT *, CAST(sum(seconds) OVER (PARTITION BY game_id, team) AS BIGINT) AS team_seconds FROM played
)
SELECT p.*, CASE WHEN team_seconds > 0 THEN seconds / team_seconds END AS share, totals_seconds, totals_wrong
FROM summed p LEFT JOIN stated s ON p.game_id = s.game_id AND p.team IS NOT DISTINCT FROM s.team
"""
