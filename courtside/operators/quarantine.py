"""Validation of the three exported tables against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import attach_per_key

OK = "ok"


def _games_by_id(games: DataFrame) -> DataFrame:
    """game_id, versions (distinct rows), home and away (of the only one)."""
    return games.dropDuplicates().groupBy("game_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.first("home_team").alias("home"),
        F.first("away_team").alias("away"),
    )


def _judged(rows: DataFrame, per_game: DataFrame, reason: Column) -> DataFrame:
    """Every row with its reason; further copies of a row are repeats."""
    columns = rows.columns
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    found = attach_per_key(distinct, per_game, ["game_id"], how="left", read_once=True)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    return found.select(*columns, reason.alias("reason"), copies).select(
        *columns, F.when(F.col("copy") > 1, "repeat").otherwise(F.col("reason")).alias("reason")
    )


def judge_exports(games: DataFrame, lines: DataFrame, totals: DataFrame) -> dict[str, DataFrame]:
    """The tables game_log, player_box and team_box with a ``reason`` for every row.

    The first reason that fits is given:

    * repeat: an equal row (nulls equal) is in the table already; one copy goes on;
    * conflict: the game is stored with different values;
    * no_game: a player line or totals row of a game that is not stored;
    * no_team: one whose team is null or neither team of its game, by exact name;
    * ok: none of these.
    """
    per_game = _games_by_id(games)
    conflict = F.when(F.col("versions") > 1, "conflict")
    team = F.coalesce(F.col("team").isin(F.col("home"), F.col("away")), F.lit(False))
    of_a_game = conflict.when(F.col("versions").isNull(), "no_game").when(~team, "no_team")
    return {
        "game_log": _judged(games, per_game, conflict.otherwise(OK)),
        "player_box": _judged(lines, per_game, of_a_game.otherwise(OK)),
        "team_box": _judged(totals, per_game, of_a_game.otherwise(OK)),
    }


_VERDICTS_SQL = """
SELECT '{table}' AS "table",
       CASE WHEN copy > 1 THEN 'repeat' WHEN versions > 1 THEN 'conflict'
            {of_a_game} ELSE 'ok' END AS reason
FROM (SELECT t.*, row_number() OVER (PARTITION BY t) AS copy FROM {table} t) r
LEFT JOIN versions v ON v.id = r.game_id
"""
_OF_A_GAME_SQL = """
WHEN versions IS NULL THEN 'no_game'
WHEN team IS NULL OR (team IS DISTINCT FROM home AND team IS DISTINCT FROM away) THEN 'no_team'
"""

QUARANTINE_COUNTS_SQL = f"""
WITH versions AS (
    SELECT game_id AS id, count(*) AS versions, any_value(home_team) AS home, any_value(away_team) AS away
    FROM (SELECT DISTINCT * FROM game_log) GROUP BY game_id
)
SELECT "table", reason, count(*) AS rows FROM (
    {_VERDICTS_SQL.format(table="game_log", of_a_game="")}
    UNION ALL {_VERDICTS_SQL.format(table="player_box", of_a_game=_OF_A_GAME_SQL)}
    UNION ALL {_VERDICTS_SQL.format(table="team_box", of_a_game=_OF_A_GAME_SQL)}
) GROUP BY ALL
"""
