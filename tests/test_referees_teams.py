import pytest

from courtside.operators import referees
from courtside.sources.tables import game_log, player_box, team_box
from tests import league
from tests.helpers import assert_same_rows

EXPECTED_SLOTS = {
    (1, "R1"): (21.0, 23.0, 44.0),
    (1, "R2"): (None, None, None),
    (2, "R2"): (22.5, 24.0, 46.5),
    (2, "R3"): (18.0, 22.0, 40.0),
    (2, "R4"): (None, None, None),
    (3, "R1"): (None, None, None),
    (3, "R2"): (18.0, 22.0, 40.0),
    (3, "R3"): (20.0, 24.0, 44.0),
    (3, "R4"): (25.0, None, None),
}


def _fouls(spark):
    return referees.game_fouls_join(league.games(spark), league.team_totals(spark))


def test_total_fouls_add_the_two_means(spark):
    got = {
        (r["slot"], r["referee"]): (r["home_fouls"], r["away_fouls"], r["total_fouls"])
        for r in referees.referee_total_fouls(league.games(spark), league.team_totals(spark)).collect()
    }
    assert got == EXPECTED_SLOTS


def test_repeated_totals_rows_multiply_the_game(spark):
    totals = league.team_totals(spark)
    doubled = totals.unionByName(totals.where("game_id = 1 AND team = 'ALPHA'"))
    rows = referees.game_fouls_join(league.games(spark), doubled).where("game_id = 1").collect()
    assert len(rows) == 2
    away = totals.unionByName(totals.where("game_id = 1 AND team = 'BETA'"))
    both = doubled.unionByName(totals.where("game_id = 1 AND team = 'BETA'"))
    assert referees.game_fouls_join(league.games(spark), both).where("game_id = 1").count() == 4
    assert referees.game_fouls_join(league.games(spark), away).where("game_id = 1").count() == 2


def test_ranking_puts_null_totals_and_null_referee_first(spark):
    ranked = referees.referee_ranking(referees.referee_total_fouls(league.games(spark), league.team_totals(spark))).collect()
    slot3 = [r["referee"] for r in sorted((r for r in ranked if r["slot"] == 3), key=lambda r: r["rank"])]
    assert slot3 == ["R1", "R4", "R2", "R3"]


def test_pooled_referee_fouls(spark):
    got = {r["referee"]: (r["assignments"], r["home_fouls"], r["away_fouls"]) for r in referees.pooled_referee_fouls(league.games(spark), league.team_totals(spark)).collect()}
    assert got["R1"] == (4, 21.0, 23.0)
    assert got["R4"] == (2, 25.0, None)


@pytest.mark.parametrize(
    "name, build, sql",
    [
        ("home", lambda g, t, p: referees.home_fouls_join(g, t), referees.HOME_FOULS_JOIN_SQL),
        ("game", lambda g, t, p: referees.game_fouls_join(g, t), referees.GAME_FOULS_JOIN_SQL),
        ("avg", lambda g, t, p: referees.referee_avg_fouls(g, t), referees.REFEREE_AVG_FOULS_SQL),
        ("total", lambda g, t, p: referees.referee_total_fouls(g, t), referees.REFEREE_TOTAL_FOULS_SQL),
        ("rank", lambda g, t, p: referees.referee_ranking(referees.referee_total_fouls(g, t)), referees.REFEREE_RANKING_SQL),
        ("pooled", lambda g, t, p: referees.pooled_referee_fouls(g, t), referees.POOLED_REFEREE_FOULS_SQL),
        ("bias", lambda g, t, p: referees.referee_home_bias(referees.game_fouls_join(g, t)), referees.REFEREE_HOME_BIAS_SQL),
    ],
)
def test_game_queries_match_sql(spark, odd, name, build, sql):
    df = build(game_log(spark, odd), team_box(spark, odd), player_box(spark, odd))
    assert_same_rows(df, odd, sql)


def test_single_slot_report_equals_the_all_slot_one(spark):
    fouls = _fouls(spark)
    one = {r["referee"]: tuple(r[1:]) for r in referees.referee_slot_fouls(fouls, "referee_2").collect()}
    all_slots = {(r["referee"]): (r["home_fouls"], r["away_fouls"], r["total_fouls"])
                 for r in referees.referee_total_fouls(league.games(spark), league.team_totals(spark)).where("slot = 2").collect()}
    assert one == all_slots


def test_home_bias_broadcasts_no_totals(spark):
    fouls = referees.game_fouls_join(league.games(spark), league.team_totals(spark))
    plan = referees.referee_home_bias(fouls)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("SortMergeJoin") == 2
