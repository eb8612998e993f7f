"""Page-level jobs over the stored page captures of a data folder.

Each reads ``page_captures``, parses the pages once in an Arrow-batched
Python stage and derives its result with native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import pages
from courtside.operators.crawl import parse_captures
from courtside.schema import PLAYER_VALUE_COLUMNS, TEAM_VALUE_COLUMNS
from courtside.sources.tables import page_captures
from courtside.workspace import cut_lineage


def _fields(spark: SparkSession, folder: str, only_ok: bool = False) -> DataFrame:
    return parse_captures(page_captures(spark, folder), only_ok=only_ok)


def html_first_text(spark: SparkSession, folder: str) -> DataFrame:
    """Team names, date text and venue of every stored page, by selector path."""
    return pages.first_texts(_fields(spark, folder))


def html_all_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every period-score span text of every stored page, in document order."""
    return pages.period_span_texts(_fields(spark, folder))


def html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped cell texts of every row of every stats table."""
    return pages.table_rows(_fields(spark, folder))


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every stats cell's text with outer white space removed."""
    return pages.stripped_cells(_fields(spark, folder))


def split_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Every shot cell split into made, attempted and percentage, with validity."""
    return pages.shot_cells(pages.stripped_cells(_fields(spark, folder)))


def expand_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every stats row widened into its values (shot cells give three)."""
    return pages.expanded_rows(pages.table_rows(_fields(spark, folder)))


def player_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The player rows of every stats table (header and totals rows dropped)."""
    return pages.player_rows(_fields(spark, folder))


def totals_row(spark: SparkSession, folder: str) -> DataFrame:
    """The last (totals) row of every stats table."""
    return pages.totals_rows(_fields(spark, folder))


def totals_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Totals rows without their four unused cells."""
    return pages.totals_cells(pages.totals_rows(_fields(spark, folder)))


def team_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The team of every stats table: home for the first, away for the rest."""
    return pages.team_attribution(_fields(spark, folder))


def period_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away period strings of every page with period spans."""
    return pages.period_scores(_fields(spark, folder))


def referee_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The three referee slots of every page with a referees block."""
    return pages.referee_slots(_fields(spark, folder))


def _checked_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    captures = page_captures(spark, folder)
    fields = parse_captures(captures, only_ok=True, carry=("url",))
    with_ids = fields.withColumn("game_id", pages.game_id_of_url(F.col("url"))).drop("url")
    return pages.with_checks(with_ids)


def extract_games(spark: SparkSession, folder: str) -> DataFrame:
    """One games row per 200 capture whose header extraction succeeds."""
    checked = _checked_with_ids(spark, folder).where(F.col("games_ok"))
    return checked.select(
        F.col("page_key").alias("capture_id"), *pages.game_columns(F.col("game_id"))
    )


def extract_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Player lines of every 200 capture whose games and player extractions succeed."""
    checked = _checked_with_ids(spark, folder).where(F.col("players_ok"))
    lines = pages.player_lines_of(checked.withColumnRenamed("page_key", "capture_id"), "capture_id", "game_id")
    return lines.select(
        "capture_id", "game_id", "team", *pages.bind_values(F.col("values"), PLAYER_VALUE_COLUMNS)
    )


def extract_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Totals rows of every 200 capture whose three extractions succeed."""
    checked = _checked_with_ids(spark, folder).where(F.col("teams_ok"))
    totals = pages.totals_of(checked.withColumnRenamed("page_key", "capture_id"), "capture_id", "game_id")
    return totals.select(
        "capture_id", "game_id", "team", *pages.bind_values(F.col("values"), TEAM_VALUE_COLUMNS)
    )


def flatten_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every player row of every 200 page, with team and expanded values, unvalidated."""
    fields = parse_captures(page_captures(spark, folder), only_ok=True, carry=("url",))
    return pages.flat_lines(fields.withColumn("game_id", pages.game_id_of_url(F.col("url"))))


def bind_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened lines of exactly 30 values, named and typed as player columns."""
    lines = flatten_lines(spark, folder).where(F.size("values") == len(PLAYER_VALUE_COLUMNS))
    return lines.select(
        "capture_id", "game_id", "team", *pages.bind_values(F.col("values"), PLAYER_VALUE_COLUMNS)
    )


def page_layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose markup no longer fits the extraction, counted by kind of failure."""
    fields = parse_captures(page_captures(spark, folder), only_ok=True, carry=("url", "fetched_at"))
    # Pages are parsed once; the drift report reads the small verdict table.
    checked = cut_lineage(pages.with_checks(fields).select("teams_ok", "detail", "url", "fetched_at"))
    return pages.layout_drift(checked)
