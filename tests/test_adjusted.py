import random

import numpy as np
import pytest

from courtside.operators.adjusted import _counted_games, adjusted_player_impact, adjusted_referee_fouls
from courtside.operators.regression import _by_observation, _product, ridge_effects

GAMES = (
    "game_id long, home_team string, home_score int, away_team string, away_score int, "
    "referee_1 string, referee_2 string, referee_3 string"
)
LINES = "game_id long, team string, player string, minutes string"


def dense_ridge(x, y, penalty=10.0):
    """Effects from the full table of pairs, with a free level."""
    x, y = np.array(x, float), np.array(y, float)
    centred = x - x.mean(0)
    return np.linalg.solve(centred.T @ centred + penalty * np.eye(x.shape[1]), centred.T @ (y - y.mean()))


def test_impact_equals_a_dense_solver(spark):
    # A made-up league of 60 games; one player is in every home game.
    draw = random.Random(6)
    games, lines, table = [], [], []
    names = ["STAR"] + [f"P{k}" for k in range(12)]
    for g in range(60):
        home, away = draw.sample(["X", "Y", "Z"], 2)
        games.append((g, home, draw.randrange(60, 99), away, draw.randrange(60, 99), None, None, None))
        row = dict.fromkeys(names, 0.0)
        for name in ["STAR", *draw.sample(names[1:], 7)]:
            side = 1 if name == "STAR" else draw.choice([1, -1])
            seconds = draw.randrange(1, 2400)
            lines.append((g, home if side == 1 else away, name, f"{seconds // 60}:{seconds % 60:02d}"))
            row[name] += side * seconds / 2400
        table.append([row[n] for n in names])
    odd_games = [(70, "X", None, "Y", 1, None, None, None), (71, "X", 5, "X", 1, None, None, None), games[0]]
    odd_lines = [
        lines[0], (0, "X", None, "10:00"), (1, games[1][1], "P1", "00:00"), (1, games[1][1], "P1", "x"),
        (1, "W", "P1", "10:00"), (1, None, "P1", "10:00"), (70, "X", "P1", "10:00"), (99, "X", "GHOST", "10:00"),
    ]
    found = adjusted_player_impact(
        spark.createDataFrame(lines + odd_lines, LINES), spark.createDataFrame(games + odd_games, GAMES)
    ).collect()
    expected = dict(zip(names, dense_ridge(table, [g[2] - g[4] for g in games])))
    played = {n: sum(r[k] != 0 for r in table) for k, n in enumerate(names)}
    assert {r.player: r.games for r in found} == played
    assert {r.player: r.impact for r in found} == pytest.approx(expected, abs=1e-5)


def test_impact_without_games_or_lines(spark):
    games, lines = spark.createDataFrame([], GAMES), spark.createDataFrame([], LINES)
    assert adjusted_player_impact(lines, games).collect() == []
    one = spark.createDataFrame([(1, "X", 9, "Y", 5, None, None, None)], GAMES)
    found = adjusted_player_impact(spark.createDataFrame([(1, "X", "A", "20:00")], LINES), one).collect()
    # One game only sets the level.
    assert [tuple(r) for r in found] == [("A", 1, 0.0)]


def test_referee_fouls_equal_a_dense_solver(spark):
    draw = random.Random(9)
    # A referee and a team share the name R0.
    teams, referees = ["X", "Y", "R0"], ["R0", "R1", "R2", "R3", "R4"]
    games, totals, table, fouls = [], [], [], []
    for g in range(50):
        home, away = draw.sample(teams, 2)
        called = draw.sample(referees, draw.choice([0, 2, 3]))
        games.append((g, home, 1, away, 2, *(called + [None] * 3)[:3]))
        both = draw.randrange(10, 30), draw.randrange(10, 30)
        totals += [(g, home, both[0]), (g, away, both[1])]
        table.append([t in (home, away) for t in teams] + [r in called for r in referees])
        fouls.append(sum(both))
    odd_games = [
        (80, "X", 1, "Y", 2, "R1", None, None), (80, "X", 1, "Y", 3, "R1", None, None),
        (81, "X", 1, "Y", 2, "R1", None, None), (82, "X", 1, "Y", 2, "R1", None, None), games[3],
    ]
    odd_totals = [(80, "X", 5), (80, "Y", 5), (81, "X", 5), (81, "Y", None), (82, "X", 5), (82, "Y", 5), (82, "Y", 6), totals[0]]
    found = adjusted_referee_fouls(
        spark.createDataFrame(games + odd_games, GAMES),
        spark.createDataFrame(totals + odd_totals, "game_id long, team string, fouls int"),
    ).collect()
    effects = dense_ridge(table, fouls)[3:]
    assert {r.referee: r.effect for r in found} == pytest.approx(dict(zip(referees, effects - effects.mean())), abs=1e-5)
    assert {r.referee: r.games for r in found} == {r: sum(row[3 + k] for row in table) for k, r in enumerate(referees)}


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_effects_with_observations_cut_by_batches(spark, broadcast_rows):
    draw = random.Random(3)
    table = [[draw.choice([0, 0, 1, -2]) for _ in range(9)] for _ in range(70)]
    outcomes = [float(draw.randrange(50)) for _ in table]
    entries = [(g, k, float(x)) for g, row in enumerate(table) for k, x in enumerate(row) if x]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "3")
    try:
        found = ridge_effects(
            spark.createDataFrame(list(enumerate(outcomes)), "observation long, outcome double"),
            spark.createDataFrame(entries, "observation long, feature int, x double"),
            10.0,
            broadcast_rows=broadcast_rows,
        ).collect()
    finally:
        spark.conf.set(batch, before)
    assert {r.feature: r.effect for r in found} == pytest.approx(dict(enumerate(dense_ridge(table, outcomes))), abs=1e-5)


def test_a_step_shuffles_sums_only(spark):
    entries = spark.range(300).selectExpr("id % 50 observation", "id % 7 feature", "1.0D x").distinct()
    ids = spark.range(7).selectExpr("id", "id feature")
    step = _product(_by_observation(entries, ids), spark.range(7).selectExpr("id", "1.0D value"), True)
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(id") == plan.count("Exchange hashpartitioning") == 1


def test_no_task_holds_the_totals_of_all_games(spark):
    games = spark.createDataFrame([(1, "X", 1, "Y", 2, "R1", None, "R1")], GAMES)
    totals = spark.createDataFrame([(1, "X", 5), (1, "Y", 6)], "game_id long, team string, fouls int")
    counted = _counted_games(games, totals)
    assert [tuple(r) for r in counted.collect()] == [(1, 11.0, ["X", "Y"], ["R1"])]
    assert "Broadcast" not in counted._jdf.queryExecution().executedPlan().toString()
