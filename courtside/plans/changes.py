"""What a crawl changes in the exported tables, as a feed for copies of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.changes import ADDED, REMOVED, apply_changes, row_changes
from courtside.operators.joins import attach_per_key
from courtside.plans.crawl import run_ingest
from courtside.plans.ingest import EXPORT_SCHEMAS, output_path, read_output
from courtside.sources.tables import exported_tables
from courtside.workspace import fresh_folder

# What the rows of each table are called in the feed's summary.
COUNTED_AS = {"games": "games", "player_stats": "lines", "team_stats": "totals"}


def read_feed(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """The changed rows of ``table``: change (removed or added) and the table's columns."""
    change = T.StructField("change", T.StringType())
    schema = T.StructType([change, *EXPORT_SCHEMAS[table].fields])
    return spark.read.schema(schema).parquet(output_path(feed_dir, table))


def write_change_feed(
    stored: dict[str, DataFrame], crawl: dict[str, DataFrame], feed_dir: str
) -> DataFrame:
    """Write the rows that a crawl removes from and adds to the stored tables.

    ``stored`` and ``crawl`` map games, player_stats and team_stats to tables, as
    ``ingest.upsert_games`` takes them, and the feed leads to the tables that it
    gives. Returns one row per accepted game, changed or not: game_id, known
    (whether it was stored before) and the removed and added rows of each table.
    """
    spark = crawl["games"].sparkSession
    accepted = crawl["games"].select("game_id").distinct()
    counted = None
    for table, label in COUNTED_AS.items():
        old = attach_per_key(stored[table], accepted, ["game_id"], how="left_semi")
        row_changes(old, crawl[table]).write.parquet(output_path(feed_dir, table))
        rows = read_feed(spark, feed_dir, table).select(
            "game_id", F.concat(F.lit(f"{label}_"), "change").alias("kind")
        )
        counted = rows if counted is None else counted.unionByName(rows)
    kinds = [f"{label}_{change}" for label in COUNTED_AS.values() for change in (REMOVED, ADDED)]
    per_game = counted.groupBy("game_id").agg(
        *(F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in kinds)
    )
    known = stored["games"].select("game_id").distinct().withColumn("known", F.lit(True))
    return (
        accepted.join(known, "game_id", "left")
        .join(per_game, "game_id", "left")
        .fillna(0, kinds)
        .select("game_id", F.coalesce("known", F.lit(False)).alias("known"), *kinds)
    )


def apply_change_feed(spark: SparkSession, stored: dict[str, DataFrame], feed_dir: str) -> dict[str, DataFrame]:
    """The stored tables after the feed's changes."""
    return {table: apply_changes(df, read_feed(spark, feed_dir, table)) for table, df in stored.items()}


def crawl_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl, then write the changes it makes to the exported tables; counts per game."""
    crawled = run_ingest(spark, folder)
    crawl = {table: read_output(spark, crawled, table) for table in EXPORT_SCHEMAS}
    return write_change_feed(exported_tables(spark, folder), crawl, fresh_folder(spark, "changes"))
