"""Differences between tables whose rows may repeat, and how to apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import attach_per_key

REMOVED, ADDED = "removed", "added"


def _repeated(counted: DataFrame, times) -> DataFrame:
    """Every row of ``counted`` as often as ``times`` says; the column ``n`` goes."""
    return counted.withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), times))).drop("n")


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows to take from ``old`` and to add to it to get ``new``.

    Columns: change (removed or added), then those of ``old``. Equal rows, nulls
    equal, pair off one to one, and what is left over is listed as often as it
    occurs. Equal rows are counted where they are read, so a row stored very often
    costs no more than others.
    """
    columns = old.columns
    counted = (
        old.withColumn("n", F.lit(-1).cast("long"))
        .unionByName(new.select(*columns).withColumn("n", F.lit(1).cast("long")))
        .groupBy(*columns)
        .agg(F.sum("n").alias("n"))
        .where("n <> 0")
    )
    change = F.when(F.col("n") < 0, REMOVED).otherwise(ADDED).alias("change")
    return _repeated(counted.select(change, *columns, "n"), F.abs("n"))


def apply_changes(old: DataFrame, changes: DataFrame, key: str = "game_id") -> DataFrame:
    """``old`` after the changes that ``row_changes`` listed.

    Only rows whose ``key`` has changes are counted again; the others stay where
    they are.
    """
    columns = old.columns
    touched = changes.select(key).distinct()
    kept = attach_per_key(old, touched, [key], how="left_anti")
    sign = F.when(F.col("change") == ADDED, 1).otherwise(-1).cast("long")
    counted = (
        attach_per_key(old, touched, [key], how="left_semi")
        .select(*columns, F.lit(1).cast("long").alias("n"))
        .unionByName(changes.select(*columns, sign.alias("n")))
        .groupBy(*columns)
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
    )
    return kept.select(*columns).unionByName(_repeated(counted, F.col("n")))
