from courtside.operators.standings import EXPORTED_STANDINGS_SQL, competition_standings, season_games
from courtside.sources.tables import crawl_ranges, game_log, read_table
from tests.helpers import assert_same_rows

RANGES = "range_id long, competition_id long, season string, first_id long, end_id long"


def test_matches_sql(spark, odd):
    found = competition_standings(
        game_log(spark, odd), crawl_ranges(spark, odd), read_table(spark, odd, "competitions")
    )
    assert_same_rows(found, odd, EXPORTED_STANDINGS_SQL)


def test_a_game_counts_once_per_season_however_many_ranges_list_it(spark):
    rows = [
        (1, 1, "a", 0, 10), (2, 1, "a", 5, 12), (3, 1, "a", 12, 13), (4, 1, "a", 2, 3), (5, 1, "a", 40, 41),
        (6, 1, "b", 9, 30), (7, 2, "a", 10, 10), (8, 2, "a", 20, 19), (9, 3, "x", -7, 3),
    ]
    games = spark.createDataFrame([(g,) for g in range(-8, 45)], "game_id long")
    found = season_games(games, spark.createDataFrame(rows, RANGES), chunk=4).collect()
    expected = {(g, c, s) for g in range(-8, 45) for _, c, s, first, end in rows if first <= g < end}
    assert len(found) == len(expected)
    assert {(r.game_id, r.competition_id, r.season) for r in found} == expected


def test_equal_teams_share_a_rank(spark):
    games = spark.createDataFrame(
        [(1, "A", 80, "B", 70), (2, "C", 80, "D", 70), (3, "E", 60, "F", 60), (4, "A", None, "B", 3)],
        "game_id long, home_team string, home_score int, away_team string, away_score int",
    )
    ranges = spark.createDataFrame([(1, 7, "s", 0, 9)], RANGES)
    names = spark.createDataFrame([], "competition_id long, name string")
    found = competition_standings(games, ranges, names).collect()
    assert {(r.team, r["rank"], r.competition) for r in found} == {
        (team, rank, None) for team, rank in zip("ACEFBD", (1, 1, 3, 3, 5, 5))
    }
