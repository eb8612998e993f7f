"""Effects of players and referees, separated from those of everyone around them.

A player's plus/minus also reflects team-mates and opponents, and a referee's
fouls the teams they were given. Both are untangled by one regression over all
games (``operators.regression``), with a penalty that keeps people seen in few
games near the average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.cells import minutes_to_seconds
from courtside.operators.models import usable_games
from courtside.operators.regression import ridge_effects
from courtside.workspace import cut_lineage

# A game's regular length in seconds.
GAME_SECONDS = 2400
PENALTY = 10.0


def adjusted_player_impact(lines: DataFrame, games: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """player, games, impact: points per full game that a player adds to the margin.

    Games are those of ``team_ratings``. A player takes part in a game by the
    share of its regular length that they played, positive for the home team and
    negative for the away team. Repeated lines count once; lines without a player
    or playing time, or of neither team of their game, are left out.
    """
    rated = cut_lineage(
        usable_games(games).select(
            "game_id",
            "home_team",
            "away_team",
            (F.col("home_score") - F.col("away_score")).cast("double").alias("outcome"),
            F.monotonically_increasing_id().alias("observation"),
        )
    )
    seconds = minutes_to_seconds(F.col("minutes"))
    played = lines.dropDuplicates().select("game_id", "team", "player", seconds.alias("seconds"))
    side = F.when(F.col("team") == F.col("home_team"), 1).when(F.col("team") == F.col("away_team"), -1)
    entries = (
        played.where("player IS NOT NULL AND seconds > 0")
        .join(rated, "game_id")
        .withColumn("side", side)
        .where("side IS NOT NULL")
        .groupBy("observation", F.col("player").alias("feature"))
        .agg((F.sum(F.col("side") * F.col("seconds")) / GAME_SECONDS).alias("x"))
    )
    effects = ridge_effects(rated.select("observation", "outcome"), cut_lineage(entries), penalty)
    return effects.select(
        F.col("feature").alias("player"),
        F.col("observations").alias("games"),
        F.col("effect").alias("impact"),
    )


def _counted_games(games: DataFrame, totals: DataFrame) -> DataFrame:
    """observation (game id), outcome (both teams' fouls), teams and referees of every game that counts."""

    def single(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
        """``keys`` and ``columns`` of distinct rows whose keys no other distinct row has."""
        versions = df.dropDuplicates().groupBy(*keys).agg(
            F.count(F.lit(1)).alias("versions"), *(F.first(c).alias(c) for c in columns)
        )
        return versions.where("versions = 1").drop("versions")

    fouls = single(totals.where("team IS NOT NULL"), ["game_id", "team"], ["fouls"])
    known = single(
        games, ["game_id"], ["home_team", "away_team", "referee_1", "referee_2", "referee_3"]
    ).where("home_team <> away_team")
    for side in ("home", "away"):
        own = fouls.select("game_id", F.col("team").alias(f"{side}_team"), F.col("fouls").alias(f"{side}_fouls"))
        # Broadcast, the totals of all games would be held by every task.
        known = known.join(own.hint("merge"), ["game_id", f"{side}_team"])
    return known.where("home_fouls IS NOT NULL AND away_fouls IS NOT NULL").select(
        F.col("game_id").alias("observation"),
        (F.col("home_fouls") + F.col("away_fouls")).cast("double").alias("outcome"),
        F.array("home_team", "away_team").alias("teams"),
        F.array_distinct(F.array_compact(F.array("referee_1", "referee_2", "referee_3"))).alias("referees"),
    )


def adjusted_referee_fouls(games: DataFrame, totals: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """referee, games, effect: fouls a referee adds to a game, compared with the mean referee.

    Explains both teams' fouls together by a level, the two teams and the game's
    referees. A game counts if its id has one distinct row in ``games`` with two
    different teams, and each of them has one distinct totals row with fouls.
    """
    counted = cut_lineage(_counted_games(games, totals))

    def named(kind: str) -> DataFrame:
        # A team and a referee of the same name are two features.
        feature = F.struct(F.lit(kind).alias("kind"), F.col("name"))
        return counted.select("observation", F.explode(kind).alias("name")).select(
            "observation", feature.alias("feature"), F.lit(1.0).alias("x")
        )

    entries = cut_lineage(named("teams").unionByName(named("referees")))
    effects = ridge_effects(counted.select("observation", "outcome"), entries, penalty)
    referees = cut_lineage(effects.where("feature.kind = 'referees'"))
    mean = referees.agg(F.avg("effect")).first()[0]
    return referees.select(
        F.col("feature.name").alias("referee"),
        F.col("observations").alias("games"),
        (F.col("effect") - F.lit(mean)).alias("effect"),
    )
