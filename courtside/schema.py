"""Fixed schemas of the box-score tables and their CSV header names.

Every table is typed once, here. The CSV header names are the ones the
box-score exports have always used (Spanish labels); the DataFrame columns
use English snake_case names. The two lists are kept side by side so that a
file written with the project's headers can be read back into the typed
schema and the other way round.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (column, type, CSV header) of the games table, in export order.
GAMES_COLUMNS = [
    ("game_id", T.LongType(), "id_partido"),
    ("home_team", T.StringType(), "nombre_local"),
    ("home_score", T.IntegerType(), "resultado_local"),
    ("away_team", T.StringType(), "nombre_visitante"),
    ("away_score", T.IntegerType(), "resultado_visitante"),
    ("home_periods", T.StringType(), "parciales_local"),
    ("away_periods", T.StringType(), "parciales_visitante"),
    ("played_at", T.StringType(), "fecha_partido"),
    ("referee_1", T.StringType(), "arbitro1"),
    ("referee_2", T.StringType(), "arbitro2"),
    ("referee_3", T.StringType(), "arbitro3"),
    ("venue", T.StringType(), "pista_partido"),
    ("address", T.StringType(), "direccion_partido"),
]

# (column, type, CSV header) of the player lines table, in export order.
# Positions 2.. (starter..plus_minus) are the 30 values one stats-table row
# expands to.
PLAYER_COLUMNS = [
    ("game_id", T.LongType(), "id_partido"),
    ("team", T.StringType(), "equipo"),
    ("starter", T.StringType(), "titular"),
    ("jersey", T.StringType(), "dorsal"),
    ("player", T.StringType(), "nombre"),
    ("minutes", T.StringType(), "minutos"),
    ("points", T.IntegerType(), "puntos"),
    ("fg2_made", T.IntegerType(), "T2 encestados"),
    ("fg2_att", T.IntegerType(), "T2 totales"),
    ("fg2_pct", T.StringType(), "% T2"),
    ("fg3_made", T.IntegerType(), "T3 encestados"),
    ("fg3_att", T.IntegerType(), "T3 totales"),
    ("fg3_pct", T.StringType(), "% T3"),
    ("fg_made", T.IntegerType(), "TC encestados"),
    ("fg_att", T.IntegerType(), "TC totales"),
    ("fg_pct", T.StringType(), "% TC"),
    ("ft_made", T.IntegerType(), "TL encestados"),
    ("ft_att", T.IntegerType(), "TL totales"),
    ("ft_pct", T.StringType(), "% TL"),
    ("reb_off", T.IntegerType(), "rebotes_ofensivos"),
    ("reb_def", T.IntegerType(), "rebotes_defensivos"),
    ("reb_total", T.IntegerType(), "rebotes_totales"),
    ("assists", T.IntegerType(), "asistencias"),
    ("steals", T.IntegerType(), "recuperaciones"),
    ("turnovers", T.IntegerType(), "perdidas"),
    ("blocks", T.IntegerType(), "tapones_favor"),
    ("blocks_against", T.IntegerType(), "tapones_contra"),
    ("dunks", T.IntegerType(), "mates"),
    ("fouls", T.IntegerType(), "faltas_cometidas"),
    ("fouls_drawn", T.IntegerType(), "faltas_recibidas"),
    ("rating", T.IntegerType(), "valoracion"),
    ("plus_minus", T.IntegerType(), "+/-"),
]

_TEAM_NAMES = {
    "game_id", "team", "minutes", "points", "fg2_made", "fg2_att", "fg2_pct",
    "fg3_made", "fg3_att", "fg3_pct", "fg_made", "fg_att", "fg_pct", "ft_made",
    "ft_att", "ft_pct", "reb_off", "reb_def", "reb_total", "assists", "steals",
    "turnovers", "blocks", "blocks_against", "dunks", "fouls", "fouls_drawn",
    "rating",
}

# The team totals table has the player columns minus starter, jersey, player
# and plus_minus, in the same order.
TEAM_COLUMNS = [c for c in PLAYER_COLUMNS if c[0] in _TEAM_NAMES]

REJECT_COLUMNS = [
    ("game_id", T.LongType()),
    ("error_class", T.StringType()),
    ("status", T.IntegerType()),
    ("detail", T.StringType()),
]

OUTCOME_COLUMNS = [
    ("game_id", T.LongType()),
    ("outcome", T.StringType()),
    ("error_class", T.StringType()),
    ("status", T.IntegerType()),
    ("player_lines", T.IntegerType()),
    ("team_lines", T.IntegerType()),
]

CAPTURE_COLUMNS = [
    ("capture_id", T.LongType()),
    ("url", T.StringType()),
    ("status", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("html", T.StringType()),
]

CRAWL_RANGE_COLUMNS = [
    ("range_id", T.LongType()),
    ("competition_id", T.LongType()),
    ("season", T.StringType()),
    ("url_base", T.StringType()),
    ("first_id", T.LongType()),
    ("end_id", T.LongType()),
    ("end_id_real", T.LongType()),
]

# The values a player stats row expands to (starter..plus_minus) and a totals
# row expands to (minutes..rating).
PLAYER_VALUE_COLUMNS = PLAYER_COLUMNS[2:]
TEAM_VALUE_COLUMNS = TEAM_COLUMNS[2:]


def struct_of(columns) -> T.StructType:
    """StructType of (name, type, ...) tuples."""
    return T.StructType([T.StructField(c[0], c[1], True) for c in columns])


GAMES_SCHEMA = struct_of(GAMES_COLUMNS)
PLAYER_SCHEMA = struct_of(PLAYER_COLUMNS)
TEAM_SCHEMA = struct_of(TEAM_COLUMNS)
REJECT_SCHEMA = struct_of(REJECT_COLUMNS)
OUTCOME_SCHEMA = struct_of(OUTCOME_COLUMNS)
CAPTURE_SCHEMA = struct_of(CAPTURE_COLUMNS)
CRAWL_RANGE_SCHEMA = struct_of(CRAWL_RANGE_COLUMNS)

SCHEMAS = {
    "games": GAMES_COLUMNS,
    "player_stats": PLAYER_COLUMNS,
    "team_stats": TEAM_COLUMNS,
}

# CSV file stem of each box-score table in the exported folder layout.
CSV_FILES = {
    "games": "partidos",
    "player_stats": "player_stats",
    "team_stats": "estadisticas_total_equipo",
}

# Exported tables in the data folder and the box-score table each one holds.
EXPORT_TABLES = {
    "game_log": "games",
    "player_box": "player_stats",
    "team_box": "team_stats",
}
