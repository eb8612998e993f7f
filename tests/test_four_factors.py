import pytest

from courtside.operators.four_factors import COUNTERS, TEAM_FOUR_FACTORS_SQL, team_four_factors
from courtside.sources.tables import team_box
from tests.helpers import assert_same_rows


def test_matches_sql(spark, odd):
    assert_same_rows(team_four_factors(team_box(spark, odd)), odd, TEAM_FOUR_FACTORS_SQL)


def test_only_complete_games_of_two_teams_count(spark):
    # points, fg2_made, fg2_att, fg3_made, fg3_att, ft_made, ft_att, reb_off, reb_def, turnovers
    a, b = (80, 20, 40, 10, 20, 10, 25, 9, 30, 11), (70, 25, 50, 5, 10, 5, 0, 10, 27, 10)
    rows = [(1, "A", *a), (1, "B", *b), (1, "B", *b), (2, "A", *a), (3, "A", *a), (3, "A", *b),
            (4, "A", *a), (4, None, *b), (5, "A", *a), (5, "B", None, *b[1:]), (6, "A", *a), (6, "B", *b), (6, "C", *b),
            (7, "Z", *[0] * 10), (7, "Y", *[0] * 10)]
    table = spark.createDataFrame(rows, "game_id long, team string, " + ", ".join(f"{c} int" for c in COUNTERS))
    found = {r.team: r for r in team_four_factors(table).collect()}
    assert found.keys() == {"A", "B", "Y", "Z"} and found["A"].games == 1
    assert tuple(found["A"])[2:] == pytest.approx(
        (8000 / 73, 7000 / 60, 35 / 60, 11 / 82, 9 / 36, 10 / 60, 32.5 / 60, 10 / 70, 10 / 40, 5 / 60))
    assert tuple(found["Z"])[2:] == (None,) * 10
