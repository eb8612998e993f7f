"""League tables per competition and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.crawl import FRONTIER_CHUNK
from courtside.operators.teams import team_records


def listed_spans(ranges: DataFrame) -> DataFrame:
    """(competition_id, season, first_id, end_id): the ids each season lists, as disjoint spans.

    Overlapping and touching crawl ranges of one season become one span, so an id
    lies in at most one span per competition and season.
    """
    season = Window.partitionBy("competition_id", "season").orderBy("first_id", "end_id")
    before = F.max("end_id").over(season.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_id") <= before, 0).otherwise(1)
    return (
        ranges.where("end_id > first_id")
        .withColumn("starts", starts)
        .withColumn("span", F.sum("starts").over(season))
        .groupBy("competition_id", "season", "span")
        .agg(F.min("first_id").alias("first_id"), F.max("end_id").alias("end_id"))
        .drop("span")
    )


def season_games(games: DataFrame, ranges: DataFrame, chunk: int = FRONTIER_CHUNK) -> DataFrame:
    """``games`` with the competition_id and season of every crawl range that lists them.

    Ids are cut into chunks; a span meets only the games of the chunks it touches,
    so neither every id is listed nor every game compared with every range. A game
    comes once per competition and season; unlisted ones are left out.
    """
    spans = listed_spans(ranges).withColumn(
        "chunk",
        F.explode(
            F.sequence(F.floor(F.col("first_id") / chunk), F.floor((F.col("end_id") - 1) / chunk))
        ),
    )
    return (
        games.withColumn("chunk", F.floor(F.col("game_id") / chunk))
        .join(spans, "chunk")
        .where("game_id >= first_id AND game_id < end_id")
        .drop("chunk", "first_id", "end_id")
    )


def competition_standings(games: DataFrame, ranges: DataFrame, competitions: DataFrame) -> DataFrame:
    """Each team's record and rank per competition and season.

    Teams are ranked by wins, then by points for minus points against; teams equal
    in both share a rank, and the next one follows after a gap. Games count as in
    ``team_records``. The name of a competition missing in ``competitions`` is null.
    """
    season = ("competition_id", "season")
    records = team_records(season_games(games, ranges), season)
    difference = F.col("points_for") - F.col("points_against")
    best_first = Window.partitionBy(*season).orderBy(F.desc("wins"), difference.desc())
    names = competitions.select("competition_id", F.col("name").alias("competition"))
    return (
        records.withColumn("rank", F.rank().over(best_first))
        .join(names, "competition_id", "left")
        .select(
            "competition_id", "competition", "season", "team", "rank",
            "games", "wins", "losses", "points_for", "points_against",
        )
    )


# The same over the exported games, for tests.
EXPORTED_STANDINGS_SQL = """
WITH listed AS (
    SELECT DISTINCT g.*, r.competition_id, r.season
    FROM game_log g JOIN crawl_ranges r ON g.game_id >= r.first_id AND g.game_id < r.end_id
    WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL
), sides AS (
    SELECT competition_id, season, home_team AS team, home_score AS own, away_score AS other FROM listed
    UNION ALL SELECT competition_id, season, away_team, away_score, home_score FROM listed
), records AS (
    SELECT competition_id, season, team, count(*) AS games, count(*) FILTER (own > other) AS wins,
           count(*) FILTER (own < other) AS losses, CAST(sum(own) AS BIGINT) AS points_for,
           CAST(sum(other) AS BIGINT) AS points_against
    FROM sides WHERE team IS NOT NULL GROUP BY ALL
)
SELECT competition_id, name AS competition, season, team,
       CAST(rank() OVER (PARTITION BY competition_id, season
                         ORDER BY wins DESC, points_for - points_against DESC) AS INTEGER) AS rank,
       games, wins, losses, points_for, points_against
FROM records LEFT JOIN competitions USING (competition_id)
"""
