"""Team fouls per game and the referee foul reports built on them.

A game row is matched to team totals rows by game id and exact team name
(case and spaces count; a null name never matches). The matches are left
joins, so a game keeps its row with null fouls when a side has no totals
row, and repeated totals rows multiply the game, as the stored exports have
always been read. Means do not need those multiplied rows: totals are reduced
to one row per game and team first, and each game counts with its weight.

Both joins carry ``game_id`` in their keys, so the hot team that plays a
large share of all games is spread over many tasks by game id. The three
referee slots are unpivoted into (slot, referee) rows and reduced by one
aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = (1, 2, 3)


def _fouls_of(team_totals: DataFrame, prefix: str) -> DataFrame:
    # Stored totals take far less room than they do in memory, so Spark would
    # broadcast millions of them to every task if it went by the files' size.
    return team_totals.select(
        F.col("game_id").alias(f"_{prefix}_game"),
        F.col("team").alias(f"_{prefix}_team"),
        F.col("fouls").alias(f"{prefix}_fouls"),
    ).hint("merge")


def home_fouls_join(games: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Every game row with the home team's committed fouls (left join)."""
    home = _fouls_of(team_totals, "home")
    joined = games.join(
        home,
        (F.col("game_id") == F.col("_home_game")) & (F.col("home_team") == F.col("_home_team")),
        "left",
    )
    return joined.select(*[F.col(c) for c in games.columns], "home_fouls")


HOME_FOULS_JOIN_SQL = """
SELECT g.*, t.fouls AS home_fouls
FROM game_log g LEFT JOIN team_box t ON g.game_id = t.game_id AND g.home_team = t.team
"""


def game_fouls_join(games: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Every game row with both teams' committed fouls (two left joins)."""
    away = _fouls_of(team_totals, "away")
    joined = home_fouls_join(games, team_totals).join(
        away,
        (F.col("game_id") == F.col("_away_game")) & (F.col("away_team") == F.col("_away_team")),
        "left",
    )
    return joined.select(*[F.col(c) for c in games.columns], "home_fouls", "away_fouls")


GAME_FOULS_JOIN_SQL = """
SELECT g.*, h.fouls AS home_fouls, a.fouls AS away_fouls
FROM game_log g
LEFT JOIN team_box h ON g.game_id = h.game_id AND g.home_team = h.team
LEFT JOIN team_box a ON g.game_id = a.game_id AND g.away_team = a.team
"""


def referee_slot_rows(game_fouls: DataFrame) -> DataFrame:
    """(slot, referee, home_fouls, away_fouls): one row per game row and slot."""
    slots = F.array(
        *[
            F.struct(F.lit(s).alias("slot"), F.col(f"referee_{s}").alias("referee"))
            for s in SLOTS
        ]
    )
    return game_fouls.select(F.inline(slots), "home_fouls", "away_fouls")


def referee_slot_fouls(game_fouls: DataFrame, slot_column: str) -> DataFrame:
    """(referee, home_fouls, away_fouls, total_fouls) for one referee column.

    The per-slot report on its own; ``referee_total_fouls`` computes all
    three slots in one aggregate.
    """
    agg = game_fouls.groupBy(F.col(slot_column).alias("referee")).agg(
        F.avg("home_fouls").alias("home_fouls"), F.avg("away_fouls").alias("away_fouls")
    )
    return agg.withColumn("total_fouls", F.col("home_fouls") + F.col("away_fouls"))


def _side_sums(team_totals: DataFrame, prefix: str) -> DataFrame:
    """Per game and team: totals rows, those with known fouls, and their sum."""
    return team_totals.groupBy(
        F.col("game_id").alias(f"_{prefix}_game"), F.col("team").alias(f"_{prefix}_team")
    ).agg(
        F.count(F.lit(1)).alias(f"_{prefix}_rows"),
        F.count("fouls").alias(f"_{prefix}_known"),
        F.sum("fouls").alias(f"_{prefix}_sum"),
    )


def _slot_sums(games: DataFrame, team_totals: DataFrame) -> DataFrame:
    """One row per game row and slot with what it adds to the referee's means.

    A game with h home and a away totals rows stands for h * a joined rows
    (a missing side counts as one row without fouls).
    """
    joined = games
    for side in ("home", "away"):
        joined = joined.join(
            _side_sums(team_totals, side),
            (F.col("game_id") == F.col(f"_{side}_game"))
            & (F.col(f"{side}_team") == F.col(f"_{side}_team")),
            "left",
        )
    home_rows = F.coalesce(F.col("_home_rows"), F.lit(1))
    away_rows = F.coalesce(F.col("_away_rows"), F.lit(1))
    slots = F.array(
        *[
            F.struct(F.lit(s).alias("slot"), F.col(f"referee_{s}").alias("referee"))
            for s in SLOTS
        ]
    )
    return joined.select(
        F.inline(slots),
        (home_rows * away_rows).alias("rows"),
        (F.col("_home_known") * away_rows).alias("home_known"),
        (F.col("_home_sum") * away_rows).alias("home_sum"),
        (F.col("_away_known") * home_rows).alias("away_known"),
        (F.col("_away_sum") * home_rows).alias("away_sum"),
    )


def _mean(side: str):
    """Mean fouls of a side over joined rows where they are known, else null."""
    known = F.sum(f"{side}_known")
    return F.when(known > 0, F.sum(f"{side}_sum") / known).alias(f"{side}_fouls")


def referee_avg_fouls(games: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Mean home and away fouls per (slot, referee); a null referee is a group."""
    return _slot_sums(games, team_totals).groupBy("slot", "referee").agg(
        _mean("home"), _mean("away")
    )


_SLOT_UNION_SQL = " UNION ALL ".join(
    f"SELECT {s} AS slot, referee_{s} AS referee, home_fouls, away_fouls FROM fouls"
    for s in SLOTS
)

REFEREE_AVG_FOULS_SQL = f"""
WITH fouls AS ({GAME_FOULS_JOIN_SQL}), slots AS ({_SLOT_UNION_SQL})
SELECT CAST(slot AS INTEGER) AS slot, referee, avg(home_fouls) AS home_fouls,
       avg(away_fouls) AS away_fouls
FROM slots GROUP BY slot, referee
"""


def referee_total_fouls(games: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Per (slot, referee): mean home fouls, mean away fouls and their sum.

    The total is the sum of the two means, not the mean of per-game sums, so
    it differs when a side's fouls are missing; slots are never pooled.
    """
    return referee_avg_fouls(games, team_totals).select(
        "slot",
        "referee",
        "home_fouls",
        "away_fouls",
        (F.col("home_fouls") + F.col("away_fouls")).alias("total_fouls"),
    )


REFEREE_TOTAL_FOULS_SQL = f"""
WITH fouls AS ({GAME_FOULS_JOIN_SQL}), slots AS ({_SLOT_UNION_SQL})
SELECT CAST(slot AS INTEGER) AS slot, referee, avg(home_fouls) AS home_fouls,
       avg(away_fouls) AS away_fouls, avg(home_fouls) + avg(away_fouls) AS total_fouls
FROM slots GROUP BY slot, referee
"""


def referee_ranking(totals: DataFrame, k: int = 1000) -> DataFrame:
    """Per slot, the first ``k`` referees by total fouls ascending, nulls first.

    Spark keeps at most ``k`` referees of each slot per task before it brings them
    together, and ``totals`` is computed once for all slots.
    """
    order = [F.col("total_fouls").asc_nulls_first(), F.col("referee").asc_nulls_first()]
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("slot").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "slot", "rank", "referee", "home_fouls", "away_fouls", "total_fouls"
    )


REFEREE_RANKING_SQL = f"""
SELECT slot, rank, referee, home_fouls, away_fouls, total_fouls FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY slot
           ORDER BY total_fouls ASC NULLS FIRST, referee ASC NULLS FIRST) AS INTEGER) AS rank
  FROM ({REFEREE_TOTAL_FOULS_SQL})
) WHERE rank <= 1000
"""


def pooled_referee_fouls(games: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Mean home and away fouls per referee over the three slots together."""
    rows = _slot_sums(games, team_totals).where(F.col("referee").isNotNull())
    agg = rows.groupBy("referee").agg(
        F.sum("rows").alias("assignments"), _mean("home"), _mean("away")
    )
    return agg.withColumn("total_fouls", F.col("home_fouls") + F.col("away_fouls"))


POOLED_REFEREE_FOULS_SQL = f"""
WITH fouls AS ({GAME_FOULS_JOIN_SQL}), slots AS ({_SLOT_UNION_SQL})
SELECT referee, count(*) AS assignments, avg(home_fouls) AS home_fouls,
       avg(away_fouls) AS away_fouls, avg(home_fouls) + avg(away_fouls) AS total_fouls
FROM slots WHERE referee IS NOT NULL GROUP BY referee
"""


def referee_home_bias(game_fouls: DataFrame) -> DataFrame:
    """Per referee over all slots: mean home-minus-away fouls with a 95% interval.

    Only assignments where both sides' fouls are known count. Columns:
    referee, assignments, mean_diff, sd_diff, ci_low, ci_high (normal
    approximation; the interval is null with fewer than two assignments).
    """
    rows = referee_slot_rows(game_fouls).where(
        F.col("referee").isNotNull() & F.col("home_fouls").isNotNull() & F.col("away_fouls").isNotNull()
    )
    diff = (F.col("home_fouls") - F.col("away_fouls")).cast("double")
    agg = rows.groupBy("referee").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.avg(diff).alias("mean_diff"),
        F.stddev_samp(diff).alias("sd_diff"),
    )
    half = F.lit(1.96) * F.col("sd_diff") / F.sqrt(F.col("assignments"))
    return agg.select(
        "referee",
        "assignments",
        "mean_diff",
        "sd_diff",
        (F.col("mean_diff") - half).alias("ci_low"),
        (F.col("mean_diff") + half).alias("ci_high"),
    )


REFEREE_HOME_BIAS_SQL = f"""
WITH fouls AS ({GAME_FOULS_JOIN_SQL}), slots AS ({_SLOT_UNION_SQL}),
d AS (SELECT referee, CAST(home_fouls - away_fouls AS DOUBLE) AS diff FROM slots
      WHERE referee IS NOT NULL AND home_fouls IS NOT NULL AND away_fouls IS NOT NULL),
a AS (SELECT referee, count(*) AS assignments, avg(diff) AS mean_diff, stddev_samp(diff) AS sd_diff
      FROM d GROUP BY referee)
SELECT referee, assignments, mean_diff, sd_diff,
       mean_diff - 1.96 * sd_diff / sqrt(assignments) AS ci_low,
       mean_diff + 1.96 * sd_diff / sqrt(assignments) AS ci_high
FROM a
"""
