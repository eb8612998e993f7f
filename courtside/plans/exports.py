"""Jobs over the exported tables: CSV export and reload, deduplication,
typed views, name checks and approximate statistics.

Jobs that write put their files in a fresh folder under the session's
checkpoint directory and return what they wrote, read back or counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import approx, players, profile, quality, referees, teams
from courtside.schema import EXPORT_TABLES
from courtside.sources.csv_files import (
    read_box_score_csv,
    read_box_score_csv_by_value,
    read_csv_text,
    write_box_score_csv,
)
from courtside.sources.tables import game_log, player_box, read_table
from courtside.workspace import fresh_folder


def export_csv(spark: SparkSession, folder: str, out_dir: str, exports=EXPORT_TABLES) -> dict:
    """Write the exported tables of ``folder`` as CSV under ``out_dir``.

    Returns {box-score table name: CSV folder}.
    """
    paths = {}
    for export, table in exports.items():
        path = f"{out_dir.rstrip('/')}/{table}"
        write_box_score_csv(read_table(spark, folder, export), table, path)
        paths[table] = path
    return paths


def export_box_score_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write games, player lines and team totals as CSV; (table, rows) written.

    The row counts are read back from the written files.
    """
    paths = export_csv(spark, folder, fresh_folder(spark, "csv"))
    counts = [
        (table, read_box_score_csv(spark, table, path).count()) for table, path in paths.items()
    ]
    return spark.createDataFrame(counts, "table string, rows long")


# Rows written per table: the stored row counts.
EXPORT_COUNTS_SQL = """
SELECT 'games' AS "table", count(*) AS rows FROM game_log
UNION ALL SELECT 'player_stats', count(*) FROM player_box
UNION ALL SELECT 'team_stats', count(*) FROM team_box
"""

# Reading the exported player lines back gives the stored table.
LOAD_PLAYER_LINES_SQL = "SELECT * FROM player_box"


def load_box_score_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Player lines exported to CSV and read back with the fixed schema."""
    paths = export_csv(spark, folder, fresh_folder(spark, "csv"), {"player_box": "player_stats"})
    return read_box_score_csv(spark, "player_stats", paths["player_stats"])


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all three tables, exported to CSV and read back with inferred types.

    ``table`` names the table of a row; columns that it lacks are null.
    """
    paths = export_csv(spark, folder, fresh_folder(spark, "csv"))
    found = [
        read_box_score_csv_by_value(spark, table, path).select(F.lit(table).alias("table"), "*")
        for table, path in paths.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, filled and distinct values of every column of the three CSV exports."""
    paths = export_csv(spark, folder, fresh_folder(spark, "csv"))
    found = None
    for export, table in EXPORT_TABLES.items():
        columns = profile.profile_columns(read_csv_text(spark, paths[table]))
        columns = columns.select(F.lit(export).alias("table"), "*")
        found = columns if found is None else found.unionByName(columns)
    return found


def box_score_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis job: the three CSV exports read back, five top-20 boards.

    Team scoring averages and referee fouls per slot are computed as side
    results and written next to the CSV files.
    """
    out_dir = fresh_folder(spark, "analysis")
    paths = export_csv(spark, folder, f"{out_dir}/csv")
    games = read_box_score_csv(spark, "games", paths["games"])
    lines = read_box_score_csv(spark, "player_stats", paths["player_stats"])
    totals = read_box_score_csv(spark, "team_stats", paths["team_stats"])
    teams.team_avg_points(totals).write.mode("overwrite").parquet(f"{out_dir}/team_avg_points")
    fouls = referees.referee_total_fouls(games, totals)
    fouls.write.mode("overwrite").parquet(f"{out_dir}/referee_total_fouls")
    return players.top_players(lines, 20)


def referee_foul_report(spark: SparkSession, folder: str) -> DataFrame:
    """The referee job: games and team totals CSV read back, ranked per slot."""
    out_dir = fresh_folder(spark, "referees")
    paths = export_csv(
        spark, folder, out_dir, {"game_log": "games", "team_box": "team_stats"}
    )
    games = read_box_score_csv(spark, "games", paths["games"])
    totals = read_box_score_csv(spark, "team_stats", paths["team_stats"])
    ranked = referees.referee_ranking(
        referees.referee_total_fouls(games, totals), 1000
    )
    return ranked


def dedup_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each exported table with one row per distinct row.

    Rows equal in every column (nulls equal) collapse; rows differing in
    any column stay. Returns (table, rows_in, rows_out).
    """
    out_dir = fresh_folder(spark, "dedup")
    counts = []
    for export in EXPORT_TABLES:
        source = read_table(spark, folder, export)
        path = f"{out_dir}/{export}"
        source.dropDuplicates().write.mode("overwrite").parquet(path)
        counts.append((export, source.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table string, rows_in long, rows_out long")


DEDUP_COUNTS_SQL = """
SELECT 'game_log' AS "table", (SELECT count(*) FROM game_log) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM game_log)) AS rows_out
UNION ALL SELECT 'player_box', (SELECT count(*) FROM player_box),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM player_box))
UNION ALL SELECT 'team_box', (SELECT count(*) FROM team_box),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM team_box))
"""


def typed_player_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Player lines with minutes as seconds and percentages as decimals."""
    return quality.typed_player_lines(player_box(spark, folder))


def typed_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games with the date as a timestamp and periods as integer arrays."""
    return quality.typed_games(game_log(spark, folder))


def normalize_apostrophe(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct player name with U+00B4 read as an apostrophe."""
    return quality.player_names(player_box(spark, folder))


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Name spellings that differ only in case, spacing or apostrophe."""
    return quality.player_name_variants(player_box(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and an estimate of distinct player names per team."""
    return approx.approx_distinct_players(player_box(spark, folder))


def approx_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of points per line for each team."""
    return approx.approx_points_quantiles(player_box(spark, folder))


def approx_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 named players with the most total points."""
    return approx.approx_top_scorers(player_box(spark, folder), 20)
