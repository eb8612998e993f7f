"""Why teams win: efficiency and the four factors, of each team and its opponents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import attach_per_key

COUNTERS = [
    "points", "fg2_made", "fg2_att", "fg3_made", "fg3_att", "ft_made", "ft_att", "reb_off", "reb_def", "turnovers",
]


def _ratios(own: str, other: str) -> dict[str, Column]:
    """Rating and factors from summed counters with the prefixes ``own`` and ``other``."""

    def col(name: str) -> Column:
        return F.col(f"{own}{name}").cast("double")

    made, tried = col("fg2_made") + col("fg3_made"), col("fg2_att") + col("fg3_att")
    ends = tried + 0.44 * col("ft_att")

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole != 0, part / whole)

    return {
        "rating": ratio(100 * col("points"), ends - col("reb_off") + col("turnovers")),
        "efg": ratio(made + 0.5 * col("fg3_made"), tried),
        "tov_rate": ratio(col("turnovers"), ends + col("turnovers")),
        "orb_rate": ratio(col("reb_off"), col("reb_off") + F.col(f"{other}reb_def")),
        "ft_rate": ratio(col("ft_made"), tried),
    }


def team_four_factors(totals: DataFrame) -> DataFrame:
    """Points per 100 possessions, shooting, turnovers, rebounds and free throws per team.

    Repeated totals rows count once. A game counts if it then has exactly two rows,
    of two named teams and with every counter. Ratios are those of the sums over a
    team's games, null where there is nothing to divide by.
    """
    rows = totals.dropDuplicates().select("game_id", "team", *COUNTERS)
    complete = F.col("team").isNotNull()
    for name in COUNTERS:
        complete = complete & F.col(name).isNotNull()
    per_game = (
        rows.groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(complete, 1)).alias("complete"),
            (F.min("team") != F.max("team")).alias("two_teams"),
            *(F.sum(c).alias(f"game_{c}") for c in COUNTERS),
        )
        .where("rows = 2 AND complete = 2 AND two_teams")
        .drop("rows", "complete", "two_teams")
    )
    # With two rows in a game, the opponent's counters are what the game has besides one's own.
    sums = (
        attach_per_key(rows, per_game, ["game_id"])
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("games"),
            *(F.sum(c).alias(f"own_{c}") for c in COUNTERS),
            *(F.sum(F.col(f"game_{c}") - F.col(c)).alias(f"opp_{c}") for c in COUNTERS),
        )
    )
    own, opponents = _ratios("own_", "opp_"), _ratios("opp_", "own_")
    factors = ["efg", "tov_rate", "orb_rate", "ft_rate"]
    return sums.select(
        "team",
        "games",
        own["rating"].alias("off_rating"),
        opponents["rating"].alias("def_rating"),
        *(own[f].alias(f) for f in factors),
        *(opponents[f].alias(f"opp_{f}") for f in factors),
    )


def _ratio_sql(a: str, b: str, prefix: str, rating: str) -> str:
    tried = f"sum({a}.fg2_att + {a}.fg3_att)"
    ends = f"({tried} + 0.44::DOUBLE * sum({a}.ft_att))"
    return f"""
    100.0::DOUBLE * sum({a}.points) / nullif({ends} - sum({a}.reb_off) + sum({a}.turnovers), 0) AS {rating},
    (sum({a}.fg2_made + {a}.fg3_made) + 0.5::DOUBLE * sum({a}.fg3_made)) / nullif({tried}, 0) AS {prefix}efg,
    sum({a}.turnovers) / nullif({ends} + sum({a}.turnovers), 0) AS {prefix}tov_rate,
    sum({a}.reb_off) / nullif(sum({a}.reb_off) + sum({b}.reb_def), 0)::DOUBLE AS {prefix}orb_rate,
    sum({a}.ft_made) / nullif({tried}, 0)::DOUBLE AS {prefix}ft_rate"""


TEAM_FOUR_FACTORS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM team_box),
pairs AS (SELECT game_id FROM t GROUP BY game_id HAVING count(*) = 2),
usable AS (
    SELECT * FROM t SEMI JOIN pairs USING (game_id)
    WHERE team IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in COUNTERS)}
), ratios AS (
    SELECT a.team, count(*) AS games, {_ratio_sql("a", "b", "", "off_rating")}, {_ratio_sql("b", "a", "opp_", "def_rating")}
    FROM usable a JOIN usable b ON a.game_id = b.game_id AND a.team <> b.team GROUP BY a.team
)
SELECT team, games, off_rating, def_rating, efg, tov_rate, orb_rate, ft_rate,
       opp_efg, opp_tov_rate, opp_orb_rate, opp_ft_rate
FROM ratios
"""
