from courtside.operators.lineups import STARTING_FIVE_RECORDS_SQL, starting_five_records
from courtside.operators.record_book import RECORD_BOOK_SQL, record_book
from courtside.sources.tables import game_log, player_box
from tests.helpers import assert_same_rows


def test_records_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same_rows(record_book(game_log(spark, folder), player_box(spark, folder)), folder, RECORD_BOOK_SQL)


def test_fives_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        found = starting_five_records(game_log(spark, folder), player_box(spark, folder))
        assert_same_rows(found, folder, STARTING_FIVE_RECORDS_SQL)


def test_a_record_is_equalled_then_broken(spark):
    days = ["01/01/2024 - 18:00", "01/01/2024 - 18:00", "01/01/2024 - 20:00", "02/01/2024 - 18:00", "03/01/2024 - 18:00", "soon"]
    games = spark.createDataFrame(list(enumerate(days)) + [(4, "04/01/2024 - 18:00")], "game_id long, played_at string")
    rows = [(0, "A", 20), (1, "B", 19), (1, "C", 20), (2, "D", 20), (2, "E", 20), (2, "E", 20), (3, None, 50),
            (3, "F", 21), (3, "G", None), (4, "H", 60), (5, "I", 70)]
    lines = spark.createDataFrame(
        [(g, "T", p, v, None, None) for g, p, v in rows],
        "game_id long, team string, player string, points int, reb_total int, assists int",
    )
    found = [(r.player, r.value, r.broken_at and r.broken_at.day) for r in record_book(games, lines).collect()]
    assert sorted(found) == [("A", 20, 2), ("C", 20, 2), ("D", 20, 2), ("E", 20, 2), ("F", 21, None)]
    assert record_book(games, lines.limit(0)).count() == 0


def test_only_complete_fives_have_a_record(spark):
    games = spark.createDataFrame(
        [(1, "A", 80, "B", 70), (1, "A", 80, "B", 70), (2, "B", 60, "A", 60), (3, "A", 1, "B", None), (4, "A", 5, "A", 6)],
        "game_id long, home_team string, home_score int, away_team string, away_score int",
    )
    five = list("vwxyz")
    rows = [(g, "A", p, "*") for g in (1, 2, 3, 4) for p in (five if g != 2 else five[::-1])]
    rows += [(1, "A", "v", "*"), (1, "A", "bench", None)]
    rows += [(1, "B", p, "*") for p in [*"stuv", None]] + [(2, "B", p, "*") for p in "qrstuv"]
    lines = spark.createDataFrame(rows, "game_id long, team string, player string, starter string")
    assert [tuple(r) for r in starting_five_records(games, lines).collect()] == [("A", *five, 2, 1, 0, 140, 130)]
