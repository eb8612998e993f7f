"""Model jobs over the exported tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import adjusted, models, roles, similar
from courtside.sources.tables import game_log, player_box, team_box


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares margin ratings per team with one home advantage."""
    return models.team_ratings(game_log(spark, folder))


def home_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Home-win probability of each game from 2025-07-01 on, from earlier form."""
    return models.home_win_model(game_log(spark, folder))


def player_points_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Recency-weighted points forecast of each named player's next game."""
    return models.player_points_forecast(player_box(spark, folder), game_log(spark, folder))


def player_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Stable player ids across spellings and teams, namesakes apart."""
    return models.player_identity(player_box(spark, folder), game_log(spark, folder))


def adjusted_player_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's own effect on the margin, apart from team-mates and opponents."""
    return adjusted.adjusted_player_impact(player_box(spark, folder), game_log(spark, folder))


def adjusted_referee_fouls(spark: SparkSession, folder: str) -> DataFrame:
    """Fouls each referee adds to a game, apart from the teams' habits."""
    return adjusted.adjusted_referee_fouls(game_log(spark, folder), team_box(spark, folder))


def similar_players(spark: SparkSession, folder: str) -> DataFrame:
    """The five players whose statistical profiles are nearest to each player's."""
    return similar.similar_players(player_box(spark, folder))


def player_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Players sorted into five roles by their statistical profiles."""
    return roles.player_roles(player_box(spark, folder))
