"""Reading the project's stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads are lazy; Catalyst pushes filters and column pruning into the
scan, so callers select only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.schema import EXPORT_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def player_box(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "player_box")


def team_box(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_box")


def game_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_log")


def crawl_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_ranges")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_captures")


def exported_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The exported tables of a data folder by the names of the crawl job's tables."""
    return {box: read_table(spark, folder, export) for export, box in EXPORT_TABLES.items()}
