"""Names of the exported tables replaced by ids that stay the same from load to load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ranking import rank_rows
from courtside.workspace import cut_lineage

KINDS = ("team", "player", "referee", "venue")
# What the named columns of each exported table hold.
NAMED = {
    "game_log": {
        "home_team": "team",
        "away_team": "team",
        "referee_1": "referee",
        "referee_2": "referee",
        "referee_3": "referee",
        "venue": "venue",
    },
    "player_box": {"team": "team", "player": "player"},
    "team_box": {"team": "team"},
}


def names_in_use(tables: dict[str, DataFrame]) -> DataFrame:
    """kind, name, games: every name in ``tables`` and how many games have it as that kind.

    Names are compared exactly, and empty text is one. Nulls are none.
    """
    found = [
        rows.select(
            "game_id",
            F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(c).alias("name")) for c, k in NAMED[table].items()))),
        )
        for table, rows in tables.items()
    ]
    mentions = reduce(DataFrame.unionByName, found).where("name IS NOT NULL").distinct()
    return mentions.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("games"))


def number_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """kind, name, entity_id: ``known`` with the names that it lacks.

    New names get the numbers after the largest one in use, whatever their kind, so
    no two rows share an id.
    """
    known = known.select("kind", "name", "entity_id")
    last = known.agg(F.coalesce(F.max("entity_id"), F.lit(0))).first()[0]
    new = names.select("kind", "name").join(known, ["kind", "name"], "left_anti")
    numbered = rank_rows(new, [F.col("kind"), F.col("name")], "place")
    return cut_lineage(known.unionByName(numbered.select("kind", "name", (F.col("place") + F.lit(last)).alias("entity_id"))))


def with_ids(rows: DataFrame, table: str, entities: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of ``table`` with each named column ``c`` replaced by ``c_id``.

    ``entities`` has a stored table (entity_id, name) for each kind. A null stays null.
    """
    columns = [f"{c}_id" if c in NAMED[table] else c for c in rows.columns]
    for column, kind in NAMED[table].items():
        ids = entities[kind].select(F.col("name").alias(column), F.col("entity_id").alias(f"{column}_id"))
        rows = rows.join(ids, column, "left").drop(column)
    return rows.select(*columns)


def with_names(rows: DataFrame, table: str, entities: dict[str, DataFrame]) -> DataFrame:
    """The reverse of ``with_ids``."""
    ids = {f"{c}_id": c for c in NAMED[table]}
    columns = [ids.get(c, c) for c in rows.columns]
    for key, column in ids.items():
        names = entities[NAMED[table][column]].select(F.col("entity_id").alias(key), F.col("name").alias(column))
        rows = rows.join(names, key, "left").drop(key)
    return rows.select(*columns)
