"""Analysis jobs over the exported box-score tables in a data folder.

Each function takes a session and the folder holding the tables
(``player_box``, ``team_box``, ``game_log``) and returns the job's result
as a DataFrame. The work itself lives in ``courtside.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.functions.stats import missed_field_goals, missed_free_throws
from courtside.operators import four_factors, lineups, minutes, players, record_book as records, referees, teams
from courtside.sources.tables import game_log, player_box, team_box


def games_played(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per player (exact name; a null name is one group): the games-played count."""
    return players.games_played(player_box(spark, folder))


def games_played_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every named line with its player's games-played count."""
    return players.games_played_join(player_box(spark, folder))


def missed_field_goals_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its missed two- and three-point attempts."""
    lines = player_box(spark, folder)
    return lines.select("game_id", "team", "player", missed_field_goals().alias("fg_missed"))


def missed_free_throws_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its missed free throws."""
    lines = player_box(spark, folder)
    return lines.select("game_id", "team", "player", missed_free_throws().alias("ft_missed"))


def line_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Every named line's efficiency index, raw and divided by the player's games played."""
    return players.line_efficiency(player_box(spark, folder))


def player_game_highs(spark: SparkSession, folder: str) -> DataFrame:
    """Best single-line points, total rebounds and assists per player."""
    return players.player_game_highs(player_box(spark, folder))


def player_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean points, total rebounds and assists per player line."""
    return players.player_averages(player_box(spark, folder))


def player_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Mean plus/minus per player."""
    return players.player_impact(player_box(spark, folder))


def player_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean efficiency index per named player, divided by games played."""
    return players.player_efficiency(player_box(spark, folder))


def per_game_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Plain mean efficiency index per named player, with games played."""
    return players.per_game_efficiency(player_box(spark, folder))


def player_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every player metric in one row per player."""
    return players.player_season_summary(player_box(spark, folder))


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every player ranked by mean points per line."""
    return players.leaderboard(player_box(spark, folder), "avg_points")


def top_players(spark: SparkSession, folder: str) -> DataFrame:
    """The five printed top-20 boards."""
    return players.top_players(player_box(spark, folder), 20)


def team_avg_points(spark: SparkSession, folder: str) -> DataFrame:
    """Mean points per team over the team totals rows."""
    return teams.team_avg_points(team_box(spark, folder))


def home_fouls_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every game row with the home team's committed fouls."""
    return referees.home_fouls_join(game_log(spark, folder), team_box(spark, folder))


def game_fouls_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every game row with both teams' committed fouls."""
    return referees.game_fouls_join(game_log(spark, folder), team_box(spark, folder))


def _game_fouls(spark: SparkSession, folder: str) -> DataFrame:
    return referees.game_fouls_join(game_log(spark, folder), team_box(spark, folder))


def referee_avg_fouls(spark: SparkSession, folder: str) -> DataFrame:
    """Mean home and away fouls per referee, separately for each slot."""
    return referees.referee_avg_fouls(game_log(spark, folder), team_box(spark, folder))


def referee_total_fouls(spark: SparkSession, folder: str) -> DataFrame:
    """Mean home and away fouls and their sum per referee and slot."""
    return referees.referee_total_fouls(game_log(spark, folder), team_box(spark, folder))


def referee_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot, up to 1,000 referees by total fouls, fewest first."""
    return referees.referee_ranking(referees.referee_total_fouls(game_log(spark, folder), team_box(spark, folder)), 1000)


def pooled_referee_fouls(spark: SparkSession, folder: str) -> DataFrame:
    """Mean home and away fouls per referee over the three slots together."""
    return referees.pooled_referee_fouls(game_log(spark, folder), team_box(spark, folder))


def team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins, losses and points for and against per team."""
    return teams.team_records(game_log(spark, folder))


def team_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each team totals row against the sum of its team's player lines."""
    return teams.team_totals_check(team_box(spark, folder), player_box(spark, folder))


def score_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's final scores against the sum of its period scores."""
    return teams.score_check(game_log(spark, folder))


def duplicate_games(spark: SparkSession, folder: str) -> DataFrame:
    """Game ids stored more than once, with copies and distinct versions."""
    return teams.duplicate_games(game_log(spark, folder))


def team_period_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean points in each of the four periods per team."""
    return teams.team_period_profile(game_log(spark, folder))


def referee_home_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Mean home-minus-away fouls per referee with a 95% interval."""
    return referees.referee_home_bias(_game_fouls(spark, folder))


def player_minutes_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's share of the team's minutes, and totals that can't be right."""
    return minutes.player_minutes_share(player_box(spark, folder), team_box(spark, folder))


def team_four_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Points per 100 possessions and the four factors, of each team and its opponents."""
    return four_factors.team_four_factors(team_box(spark, folder))


def starting_five_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record and points of every starting five that a team has fielded."""
    return lineups.starting_five_records(game_log(spark, folder), player_box(spark, folder))


def record_book(spark: SparkSession, folder: str) -> DataFrame:
    """Every single-game record in points, rebounds and assists, and when it was broken."""
    return records.record_book(game_log(spark, folder), player_box(spark, folder))
