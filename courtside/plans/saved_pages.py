"""Folders of saved match pages to the box-score tables, without a crawl."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.pages import game_columns, parse_pages, player_line_count, with_checks
from courtside.plans.ingest import output_path, page_tables
from courtside.sources.page_files import list_page_files
from courtside.workspace import cut_lineage


@dataclass(frozen=True)
class PageFolder:
    """A folder of files named like ``123.html``, saved from ``url_base`` + ``123``.

    ``charset`` is what the files are written in: any that Python knows, such as
    ``windows-1252``.
    """

    path: str
    url_base: str
    charset: str = "UTF-8"


def _checked(spark: SparkSession, folder: PageFolder) -> DataFrame:
    files = list_page_files(spark, folder.path, folder.url_base)
    # Few files still use every core; many are not moved.
    if files.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        files = files.repartition(spark.sparkContext.defaultParallelism)
    fields = parse_pages(
        files, key="game_id", html="content", carry=("url", "game_id"), charset=folder.charset
    )
    return with_checks(fields).drop("tables")


def ingest_saved_pages(spark: SparkSession, folders: Sequence[PageFolder], out_dir: str) -> DataFrame:
    """Write the games, player_stats, team_stats and rejects of saved pages to ``out_dir``.

    A page is accepted as in the crawl job; any other one, an empty file too, is a
    row of ``rejects`` with a reason. Returns one row per file: url, game_id,
    outcome (game or parse), the teams, scores and venue of a game, and how many
    player lines and team totals it has.
    """
    checked = cut_lineage(reduce(DataFrame.unionByName, (_checked(spark, f) for f in folders)))
    for name, table in page_tables(checked.where("teams_ok")).items():
        table.write.parquet(output_path(out_dir, name))
    rejects = checked.where("NOT teams_ok").select(
        "game_id", F.lit("parse").alias("error_class"), "url", "detail"
    )
    rejects.write.parquet(output_path(out_dir, "rejects"))

    accepted = F.col("teams_ok")
    pages = checked.select(
        "url",
        "teams_ok",
        F.when(accepted, player_line_count(checked)).otherwise(0).alias("player_lines"),
        F.when(accepted, F.size("totals_values")).otherwise(0).alias("team_lines"),
        *game_columns(F.col("game_id")),
    )
    shown = ["home_team", "home_score", "away_team", "away_score", "venue"]
    return pages.select(
        "url",
        "game_id",
        F.when(accepted, "game").otherwise("parse").alias("outcome"),
        *(F.when(accepted, F.col(c)).alias(c) for c in shown),
        F.col("player_lines").cast("long"),
        F.col("team_lines").cast("long"),
    )
