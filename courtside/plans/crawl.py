"""Crawl jobs: the frontier, capture lookups and the ingest of match pages.

Jobs that write tables put them in a fresh folder under the session's
checkpoint directory (see ``courtside.workspace``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import crawl, standings
from courtside.plans import ingest
from courtside.schema import CAPTURE_SCHEMA, EXPORT_TABLES
from courtside.sources.tables import crawl_ranges, page_captures, read_table
from courtside.workspace import fresh_folder


def game_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Every game id the crawl ranges list, once, with its page URL."""
    return crawl.game_frontier(crawl_ranges(spark, folder))


def page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored captures with their schema, one row per fetch, unchanged."""
    captures = page_captures(spark, folder)
    return captures.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CAPTURE_SCHEMA.fields]
    )


def latest_capture(spark: SparkSession, folder: str) -> DataFrame:
    """The latest capture of every fetched URL, body included."""
    return crawl.latest_capture(page_captures(spark, folder))


def frontier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every frontier id with its URL's latest capture, or none."""
    frontier = crawl.game_frontier(crawl_ranges(spark, folder))
    return crawl.frontier_lookup(frontier, page_captures(spark, folder))


def status_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Every frontier id with its capture status and whether the page is parsed."""
    frontier = crawl.game_frontier(crawl_ranges(spark, folder))
    return crawl.status_gate(crawl.frontier_heads(frontier, page_captures(spark, folder)))


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    captures = page_captures(spark, folder)
    frontier = crawl.game_frontier(crawl_ranges(spark, folder))
    heads = crawl.frontier_heads(frontier, captures)
    return crawl.classify(heads, crawl.parse_ok_captures(captures))


def reject_games(spark: SparkSession, folder: str) -> DataFrame:
    """Every frontier id as a valid game or a reject with its class."""
    return crawl.reject_games(_outcomes(spark, folder))


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl range: ids listed and their outcomes by class."""
    return crawl.crawl_coverage(crawl_ranges(spark, folder), _outcomes(spark, folder))


def competition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per competition: crawl ranges, ids listed, and games and failures by class."""
    ranges = crawl_ranges(spark, folder)
    coverage = crawl.crawl_coverage(ranges, _outcomes(spark, folder))
    return crawl.competition_coverage(read_table(spark, folder, "competitions"), ranges, coverage)


def capture_retry_list(spark: SparkSession, folder: str) -> DataFrame:
    """Frontier pages to fetch again: latest fetch failed or none made."""
    captures = page_captures(spark, folder)
    frontier = crawl.game_frontier(crawl_ranges(spark, folder))
    return crawl.capture_retry_list(crawl.frontier_heads(frontier, captures), captures)


def run_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> str:
    """Run the crawl job on a data folder; returns the output folder."""
    out_dir = out_dir or fresh_folder(spark, "ingest")
    ingest.run_ingest(crawl_ranges(spark, folder), page_captures(spark, folder), out_dir)
    return out_dir


def ingest_game_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole crawl job; returns one outcome row per frontier id."""
    return ingest.read_output(spark, run_ingest(spark, folder), "outcomes")


def ingest_games(spark: SparkSession, folder: str) -> DataFrame:
    """The games table written by the crawl job."""
    return ingest.read_output(spark, run_ingest(spark, folder), "games")


def ingest_player_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The player lines written by the crawl job."""
    return ingest.read_output(spark, run_ingest(spark, folder), "player_stats")


def ingest_team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The team totals written by the crawl job."""
    return ingest.read_output(spark, run_ingest(spark, folder), "team_stats")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects written by the crawl job, with class, status and reason."""
    return ingest.read_output(spark, run_ingest(spark, folder), "rejects")


def upsert_recaptured_games(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl, then merge the accepted games into the exported tables.

    The data folder is only read, so its exports are first copied to a work
    folder, which is then merged into in place; the merged games table is
    returned.
    """
    crawled = run_ingest(spark, folder)
    exports = fresh_folder(spark, "exports")
    for export, box in EXPORT_TABLES.items():
        read_table(spark, folder, export).write.parquet(f"{exports}/{box}")
    ingest.merge_into_exports(spark, crawled, exports)
    return spark.read.schema(ingest.EXPORT_SCHEMAS["games"]).parquet(f"{exports}/games")


def competition_standings(spark: SparkSession, folder: str) -> DataFrame:
    """League tables of the crawled games per competition and season."""
    return standings.competition_standings(
        ingest_games(spark, folder),
        crawl_ranges(spark, folder),
        read_table(spark, folder, "competitions"),
    )
