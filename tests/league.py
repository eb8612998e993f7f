"""A hand-sized league whose expected results are worked out by hand.

All names and numbers are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from courtside.schema import GAMES_SCHEMA, PLAYER_SCHEMA, TEAM_SCHEMA

GAMES = [
    # game_id, home, away, referees
    (1, "ALPHA", "BETA", "R1", "R2", "R3"),
    (2, "BETA", "ALPHA", "R1", "R3", "R2"),
    (3, "ALPHA", "GAMMA", "R1", "R2", "R4"),
    (4, "GAMMA", "BETA", "R2", "R4", "R1"),
]

TEAM_TOTALS = [  # game_id, team, points, fouls; game 3 lacks its away row, game 4 both
    (1, "ALPHA", 80, 20),
    (1, "BETA", 70, 24),
    (2, "BETA", 88, 18),
    (2, "ALPHA", 85, 22),
    (3, "ALPHA", 75, 25),
]

# game_id, team, player, points, fg2_made, fg2_att, fg3_made, fg3_att, ft_made, ft_att,
# reb_total, assists, steals, blocks, turnovers, plus_minus
LINES = [
    (1, "ALPHA", "ASH", 20, 5, 8, 2, 5, 4, 4, 6, 3, 1, 0, 2, 10),
    (2, "ALPHA", "ASH", 10, 3, 7, 1, 4, 1, 2, 4, 5, 2, 1, 4, -4),
    (1, "BETA", "BAY", 12, 4, 6, 1, 3, 1, 2, 5, 1, 0, 1, 2, -10),
    (2, "BETA", "COE", 8, 4, 5, 0, 0, 0, 0, 2, 0, 0, 0, 1, 4),
    (3, "ALPHA", "COE") + (None,) * 13,
    (3, "ALPHA", None, 2, 1, 1, 0, 0, 0, 0, 1, 0, 0, 0, 0, 1),
]
LINE_FIELDS = [
    "game_id", "team", "player", "points", "fg2_made", "fg2_att", "fg3_made", "fg3_att",
    "ft_made", "ft_att", "reb_total", "assists", "steals", "blocks", "turnovers", "plus_minus",
]


def _row(schema, values: dict):
    return tuple(values.get(f.name) for f in schema.fields)


def games(spark: SparkSession):
    rows = [
        _row(GAMES_SCHEMA, dict(zip(
            ["game_id", "home_team", "away_team", "referee_1", "referee_2", "referee_3"], g)))
        for g in GAMES
    ]
    return spark.createDataFrame(rows, GAMES_SCHEMA)


def team_totals(spark: SparkSession):
    rows = [_row(TEAM_SCHEMA, dict(zip(["game_id", "team", "points", "fouls"], t))) for t in TEAM_TOTALS]
    return spark.createDataFrame(rows, TEAM_SCHEMA)


def lines(spark: SparkSession):
    rows = [_row(PLAYER_SCHEMA, dict(zip(LINE_FIELDS, r))) for r in LINES]
    return spark.createDataFrame(rows, PLAYER_SCHEMA)
