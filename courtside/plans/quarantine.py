"""Clean exports on one side, every bad row with its reason on the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.quarantine import OK, judge_exports
from courtside.schema import EXPORT_TABLES, SCHEMAS, struct_of
from courtside.sources.tables import read_table
from courtside.workspace import fresh_folder


def _read(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    schema = struct_of(SCHEMAS[EXPORT_TABLES[table]])
    return spark.read.schema(schema.add("reason", T.StringType())).parquet(f"{out_dir}/{table}")


def clean_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rows of ``table`` that passed."""
    return _read(spark, out_dir, table).where(F.col("reason") == OK).drop("reason")


def quarantined_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rows of ``table`` that were set aside: table, reason and its columns."""
    found = _read(spark, out_dir, table).where(F.col("reason") != OK)
    columns = [c for c in found.columns if c != "reason"]
    return found.select(F.lit(table).alias("table"), "reason", *columns)


def write_quarantine(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write game_log, player_box and team_box, each row under the reason it got.

    Rows are written once, into ``<out_dir>/<table>/reason=<reason>``: the folder of
    the reason ``ok`` is the clean table.
    """
    judged = judge_exports(tables["game_log"], tables["player_box"], tables["team_box"])
    for table, rows in judged.items():
        rows.write.partitionBy("reason").parquet(f"{out_dir}/{table}")


def quarantine_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Split the exported tables into clean and bad rows; rows per table and reason."""
    out_dir = fresh_folder(spark, "quarantine")
    write_quarantine({table: read_table(spark, folder, table) for table in EXPORT_TABLES}, out_dir)
    counted = None
    for table in EXPORT_TABLES:
        rows = _read(spark, out_dir, table).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
        rows = rows.select(F.lit(table).alias("table"), "reason", "rows")
        counted = rows if counted is None else counted.unionByName(rows)
    return counted
