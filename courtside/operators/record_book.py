"""Who set or equalled each single-game record, and when it was broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.cells import played_at_timestamp
from courtside.operators.joins import attach_per_key
from courtside.operators.quality import undisputed_games
from courtside.workspace import cut_lineage

STATS = ("points", "reb_total", "assists")


def standing_records(highs: DataFrame) -> DataFrame:
    """The rows of ``highs`` that no earlier or simultaneous one exceeds, with broken_at.

    ``highs`` has stat, played_at and value. Values are first reduced to one per
    minute and one per day. Days are compared in order, then the minutes of a day, so
    no task orders more than the days of the calendar or the minutes of a day.
    """
    day = F.to_date("played_at").alias("day")
    minutes = cut_lineage(highs.groupBy("stat", day, "played_at").agg(F.max("value").alias("value")))
    earlier_days = Window.partitionBy("stat").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        minutes.groupBy("stat", "day")
        .agg(F.max("value").alias("best"))
        .select("stat", "day", F.max("best").over(earlier_days).alias("before"))
    )
    so_far = Window.partitionBy("stat", "day").orderBy("played_at")
    records = (
        minutes.join(days, ["stat", "day"])
        .withColumn("best", F.greatest("before", F.max("value").over(so_far)))
        .where("value = best")
        .select("stat", "played_at", "value")
    )
    records = cut_lineage(records)
    # A record falls when the next higher one is set; there are no more than values of a stat.
    upwards = Window.partitionBy("stat").orderBy("value")
    broken = (
        records.groupBy("stat", "value")
        .agg(F.min("played_at").alias("set_at"))
        .select("stat", "value", F.lead("set_at").over(upwards).alias("broken_at"))
    )
    held = records.join(broken, ["stat", "value"])
    return highs.join(held, ["stat", "played_at", "value"])


def record_book(games: DataFrame, lines: DataFrame) -> DataFrame:
    """stat, game_id, team, player, played_at, value, broken_at: every record ever held.

    Games count if their id has one distinct row with a readable date, lines if they
    name a player. Equalling a standing record counts too; broken_at is null while
    nobody has done better. Lines are reduced to each game's best values at first and
    read again only for the games that hold a record.
    """
    dated = undisputed_games(games).select("game_id", played_at_timestamp(F.col("played_at")).alias("played_at"))
    named = lines.where("player IS NOT NULL")
    best = named.groupBy("game_id").agg(*(F.max(s).alias(s) for s in STATS))
    highs = (
        best.join(dated.where("played_at IS NOT NULL"), "game_id")
        .unpivot(["game_id", "played_at"], list(STATS), "stat", "value")
        .where("value IS NOT NULL")
    )
    held = (
        standing_records(cut_lineage(highs))
        .groupBy("game_id")
        .agg(F.collect_list(F.struct("stat", "played_at", "value", "broken_at")).alias("records"))
    )
    values = F.create_map(*(part for s in STATS for part in (F.lit(s), F.col(s))))
    holders = attach_per_key(named.select("game_id", "team", "player", *STATS), held, ["game_id"]).select(
        "game_id", "team", "player", F.inline(F.filter("records", lambda r: values[r["stat"]] == r["value"]))
    )
    return holders.select("stat", "game_id", "team", "player", "played_at", "value", "broken_at").distinct()


RECORD_BOOK_SQL = """
WITH g AS (
    SELECT game_id, CASE WHEN regexp_full_match(played_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} - [0-9]{2}:[0-9]{2}')
                         THEN try_strptime(played_at, '%d/%m/%Y - %H:%M') END AS played_at
    FROM (SELECT DISTINCT * FROM game_log) QUALIFY count(*) OVER (PARTITION BY game_id) = 1
), l AS (
    UNPIVOT (SELECT game_id, team, player, played_at, points, reb_total, assists
             FROM player_box JOIN g USING (game_id) WHERE player IS NOT NULL AND played_at IS NOT NULL)
    ON points, reb_total, assists INTO NAME stat VALUE value
), r AS (
    SELECT DISTINCT * FROM (
        SELECT *, max(value) OVER (PARTITION BY stat ORDER BY played_at) AS best FROM l
    ) WHERE value = best
)
SELECT stat, game_id, team, player, played_at, value,
       (SELECT min(l.played_at) FROM l WHERE l.stat = r.stat AND l.value > r.value) AS broken_at
FROM r
"""
