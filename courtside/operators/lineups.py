"""Records of the line-ups that teams start with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.quality import undisputed_games
from courtside.operators.teams import team_records

FIVE = 5


def starting_fives(lines: DataFrame) -> DataFrame:
    """game_id, team, players: the five starters of each side in name order.

    Repeated lines count once. A side is left out unless it has exactly five
    starters, all named and all different.
    """
    side = ["game_id", "team"]
    starters = lines.where("starter = '*' AND team IS NOT NULL").dropDuplicates().select(*side, "player")
    # Sides are counted before names are gathered, so no gathered list is longer than five.
    complete = starters.groupBy(*side).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") == FIVE)
    return (
        starters.join(complete, side, "left_semi")
        .groupBy(*side)
        .agg(F.sort_array(F.collect_set("player")).alias("players"))
        .where(F.size("players") == FIVE)
    )


def starting_five_records(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Games, wins, losses and points of every five players that a team has started.

    Games count if their id has one distinct row, with both scores and two
    different teams. A draw counts in games only.
    """
    played = undisputed_games(games).where("home_team <> away_team")
    fives = starting_fives(lines)
    for side in ("home", "away"):
        own = fives.select(
            "game_id", F.col("team").alias(f"{side}_team"), F.struct("team", "players").alias(f"{side}_five")
        )
        played = played.join(own, ["game_id", f"{side}_team"], "left")
    # The record of a five is a team's record with the five in the team's place.
    records = team_records(
        played.select(
            "game_id",
            F.col("home_five").alias("home_team"),
            F.col("away_five").alias("away_team"),
            "home_score",
            "away_score",
        )
    )
    return records.select(
        "team.team",
        *(F.col("team.players")[i].alias(f"player_{i + 1}") for i in range(FIVE)),
        "games", "wins", "losses", "points_for", "points_against",
    )


STARTING_FIVE_RECORDS_SQL = """
WITH g AS (
    SELECT * FROM (SELECT DISTINCT * FROM game_log) QUALIFY count(*) OVER (PARTITION BY game_id) = 1
), sides AS (
    SELECT game_id, home_team AS team, home_score AS own, away_score AS other FROM g WHERE home_team <> away_team
    UNION ALL
    SELECT game_id, away_team, away_score, home_score FROM g WHERE home_team <> away_team
), fives AS (
    SELECT game_id, team, list(player ORDER BY player) AS p
    FROM (SELECT DISTINCT * FROM player_box) WHERE starter = '*'
    GROUP BY game_id, team
    HAVING count(*) = 5 AND count(DISTINCT player) = 5
)
SELECT team, p[1] AS player_1, p[2] AS player_2, p[3] AS player_3, p[4] AS player_4, p[5] AS player_5,
       count(*) AS games, count(*) FILTER (WHERE own > other) AS wins,
       count(*) FILTER (WHERE own < other) AS losses,
       CAST(sum(own) AS BIGINT) AS points_for, CAST(sum(other) AS BIGINT) AS points_against
FROM sides JOIN fives USING (game_id, team)
WHERE own IS NOT NULL AND other IS NOT NULL
GROUP BY team, p
"""
