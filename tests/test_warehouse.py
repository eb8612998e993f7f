from collections import Counter

from courtside.operators.entities import NAMED
from courtside.plans import warehouse
from courtside.sources.tables import read_table
from tests.helpers import duckdb_rows

NAMES_SQL = """
SELECT kind, name, count(DISTINCT game_id) AS games FROM (
    SELECT 'team' AS kind, unnest([home_team, away_team]) AS name, game_id FROM game_log
    UNION ALL SELECT 'team', team, game_id FROM player_box
    UNION ALL SELECT 'team', team, game_id FROM team_box
    UNION ALL SELECT 'player', player, game_id FROM player_box
    UNION ALL SELECT 'referee', unnest([referee_1, referee_2, referee_3]), game_id FROM game_log
    UNION ALL SELECT 'venue', venue, game_id FROM game_log
) WHERE name IS NOT NULL GROUP BY ALL
"""


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_ids_stay_and_names_come_back(spark, odd, scratch):
    stored = {table: read_table(spark, odd, table) for table in NAMED}
    middle = stored["game_log"].approxQuantile("game_id", [0.5], 0)[0]
    part = {table: df.where(df.game_id < middle) for table, df in stored.items()}
    place = f"{scratch}/warehouse"
    ids = {}
    for tables in (part, stored, part):
        summary = warehouse.load_warehouse(spark, tables, place).collect()
        given = {(r.kind, r.name): r.entity_id for r in summary}
        assert len(set(given.values())) == len(summary) == len(given)
        assert all(given.get(key, ids[key]) == ids[key] for key in ids)
        ids |= given
        assert len(set(ids.values())) == len(ids)
        for table, df in tables.items():
            assert bag(warehouse.named_rows(spark, place, table)) == bag(df.distinct())
    known = {(k, r.name): r.entity_id for k in ("team", "player", "referee", "venue")
             for r in warehouse.warehouse_table(spark, place, k).collect()}
    assert known == ids


def test_games_per_name(spark, odd):
    found = warehouse.box_score_warehouse(spark, odd).drop("entity_id")
    assert bag(found) == Counter(duckdb_rows(odd, NAMES_SQL)[1])
