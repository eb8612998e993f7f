"""Typed views and data-quality checks of the exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.cells import (
    UNICODE_SPACE,
    comma_decimal,
    minutes_to_seconds,
    normalize_apostrophe,
    normalize_player_name,
    parse_int_list,
    played_at_timestamp,
    strip_text,
)

PERCENT_COLUMNS = ("fg2_pct", "fg3_pct", "fg_pct", "ft_pct")


def typed_player_lines(lines: DataFrame) -> DataFrame:
    """Minutes as seconds and the four shooting percentages as decimal(4,1)."""
    return lines.select(
        "game_id",
        "team",
        "player",
        minutes_to_seconds(F.col("minutes")).alias("seconds"),
        *[comma_decimal(F.col(c)).alias(c) for c in PERCENT_COLUMNS],
    )


def typed_games(games: DataFrame) -> DataFrame:
    """The date text as timestamp_ntz and the period scores as int arrays."""
    return games.select(
        "game_id",
        played_at_timestamp(F.col("played_at")).alias("played_at"),
        parse_int_list(F.col("home_periods")).alias("home_periods"),
        parse_int_list(F.col("away_periods")).alias("away_periods"),
    )


def undisputed_games(games: DataFrame) -> DataFrame:
    """The games whose id has exactly one distinct row, once each.

    A game stored in two versions has no row. Copies are combined where they are
    read, so a game stored very often costs no more than others.
    """
    row = F.struct(*games.columns)
    versions = games.groupBy("game_id").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    return versions.where("low <=> high").select("low.*")


def player_names(lines: DataFrame) -> DataFrame:
    """(player, name): each distinct stored name and its U+00B4-normalised form."""
    names = lines.select("player").where(F.col("player").isNotNull()).distinct()
    return names.select("player", normalize_player_name(F.col("player")).alias("name"))


NORMALIZE_APOSTROPHE_SQL = """
SELECT player, CASE WHEN contains(player, '/') THEN player
                    ELSE replace(player, chr(180), chr(39)) END AS name
FROM (SELECT DISTINCT player FROM player_box WHERE player IS NOT NULL)
"""


def name_key(player) -> F.Column:
    """Spelling-insensitive key: apostrophes unified, white space trimmed and
    collapsed, upper case."""
    collapsed = F.regexp_replace(strip_text(normalize_apostrophe(player)), f"{UNICODE_SPACE}+", " ")
    return F.upper(collapsed)


def player_name_variants(lines: DataFrame) -> DataFrame:
    """Name keys spelled more than one way: variants and lines per key.

    Two aggregates with partial steps: per (key, spelling), then per key.
    """
    named = lines.where(F.col("player").isNotNull()).select(
        name_key(F.col("player")).alias("name_key"), "player"
    )
    spellings = named.groupBy("name_key", "player").agg(F.count(F.lit(1)).alias("_n"))
    per_key = spellings.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("lines")
    )
    return per_key.where(F.col("variants") > 1).select(
        "name_key", F.col("variants").cast("long"), F.col("lines").cast("long")
    )


def int_list_sql(column: str) -> str:
    """SQL of ``parse_int_list``: the list of comma-separated integers, or null."""
    parts = f"string_split({column}, ',')"
    return (
        f"CASE WHEN list_bool_and(list_transform({parts}, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))"
        f" THEN list_transform({parts}, lambda x: CAST(x AS INTEGER)) END"
    )


TYPED_GAMES_SQL = f"""
SELECT game_id,
       CASE WHEN regexp_full_match(played_at, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} - [0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(played_at, '%d/%m/%Y - %H:%M') END AS played_at,
       {int_list_sql("home_periods")} AS home_periods,
       {int_list_sql("away_periods")} AS away_periods
FROM game_log
"""


def _pct_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]+,[0-9]')"
        f" THEN TRY_CAST(replace({column}, ',', '.') AS DECIMAL(4,1)) END AS {column}"
    )


TYPED_PLAYER_LINES_SQL = f"""
SELECT game_id, team, player,
       CASE WHEN regexp_full_match(minutes, '[0-9]+:[0-5][0-9]')
            THEN TRY_CAST(TRY_CAST(split_part(minutes, ':', 1) AS BIGINT) * 60
                          + CAST(split_part(minutes, ':', 2) AS BIGINT) AS INTEGER) END AS seconds,
       {", ".join(_pct_sql(c) for c in PERCENT_COLUMNS)}
FROM player_box
"""

# Unicode white space as an RE2 character class (the same 29 characters).
_SPACE_RE2 = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_NAME_KEY_SQL = (
    "upper(regexp_replace(regexp_replace(replace(player, chr(180), chr(39)), "
    f"'^{_SPACE_RE2}+|{_SPACE_RE2}+$', '', 'g'), '{_SPACE_RE2}+', ' ', 'g'))"
)

PLAYER_NAME_VARIANTS_SQL = f"""
SELECT name_key, count(DISTINCT player) AS variants, count(*) AS lines
FROM (SELECT {_NAME_KEY_SQL} AS name_key, player FROM player_box WHERE player IS NOT NULL)
GROUP BY name_key HAVING count(DISTINCT player) > 1
"""
