"""The exported tables as related tables for SQL and reporting users.

A warehouse is a folder with one subfolder for each load, ``load-<number>``, which
holds the tables team, player, referee and venue (entity_id, name) and the exported
tables with ids in place of names. Readers take the newest load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.entities import KINDS, NAMED, names_in_use, number_names, with_ids, with_names
from courtside.sources.tables import read_table
from courtside.workspace import cut_lineage, fresh_folder, list_folders, rename_path


def _loads(spark: SparkSession, warehouse: str) -> list[int]:
    return sorted(int(n.removeprefix("load-")) for n in list_folders(spark, warehouse) if n.startswith("load-"))


def warehouse_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """``table`` of the newest load."""
    return spark.read.parquet(f"{warehouse}/load-{_loads(spark, warehouse)[-1]}/{table}")


def _entities(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {kind: warehouse_table(spark, warehouse, kind) for kind in KINDS}


def named_rows(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The newest load's rows of game_log, player_box or team_box, with names again."""
    return with_names(warehouse_table(spark, warehouse, table), table, _entities(spark, warehouse))


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Load game_log, player_box and team_box; returns kind, name, entity_id and games.

    Repeated rows are stored once. Every name keeps the id that an earlier load gave
    it, also while no row has it. A load appears under its number only when all its
    tables are written, so one that was stopped leaves the warehouse as it was. Run
    one load at a time.
    """
    loads = _loads(spark, warehouse)
    known = spark.createDataFrame([], "kind string, name string, entity_id long")
    if loads:
        for kind, stored in _entities(spark, warehouse).items():
            known = known.unionByName(stored.withColumn("kind", F.lit(kind)))
    used = cut_lineage(names_in_use(tables))
    numbered = number_names(used, known)

    staged = f"{warehouse}/staged-{uuid.uuid4().hex}"
    for kind in KINDS:
        numbered.where(F.col("kind") == kind).select("entity_id", "name").write.parquet(f"{staged}/{kind}")
    # Read back, so that Spark knows their sizes and broadcasts only small ones.
    entities = {kind: spark.read.parquet(f"{staged}/{kind}") for kind in KINDS}
    for table in NAMED:
        with_ids(tables[table].dropDuplicates(), table, entities).write.parquet(f"{staged}/{table}")
    rename_path(spark, staged, f"{warehouse}/load-{loads[-1] + 1 if loads else 1}")
    return used.join(numbered, ["kind", "name"]).select("kind", "name", "entity_id", "games")


def box_score_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported tables into a new warehouse; every name with its id and games."""
    tables = {table: read_table(spark, folder, table) for table in NAMED}
    return load_warehouse(spark, tables, fresh_folder(spark, "warehouse"))
