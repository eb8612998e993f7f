import numpy as np
import pytest

from courtside.operators import models


def _games(spark, rows):
    return spark.createDataFrame(
        rows, "game_id long, home_team string, home_score int, away_team string, away_score int, played_at string"
    )


def test_ratings_are_the_minimum_norm_least_squares_fit(spark):
    # Two groups of teams never linked by a game, a repeated row and an unusable row.
    rows = [
        (1, "A", 80, "B", 70, None), (2, "B", 75, "C", 71, None), (3, "C", 60, "A", 66, None),
        (4, "A", 90, "C", 88, None), (5, "D", 50, "E", 58, None), (6, "E", 61, "D", 60, None),
        (1, "A", 80, "B", 70, None), (7, "A", None, "B", 1, None), (8, "A", 10, "A", 0, None),
    ]
    ratings, h = models.fit_team_ratings(_games(spark, rows))
    got = {r["team"]: (r["games"], r["rating"]) for r in ratings.collect()}
    teams = sorted(got)
    usable = [r for r in dict.fromkeys(rows) if r[2] is not None and r[4] is not None and r[1] != r[3]]
    a = np.zeros((len(usable), len(teams) + 1))
    for k, r in enumerate(usable):
        a[k, teams.index(r[1])], a[k, teams.index(r[3])], a[k, -1] = 1, -1, 1
    x = np.linalg.pinv(a) @ np.array([r[2] - r[4] for r in usable], float)
    for t in teams:
        assert got[t][1] == pytest.approx(x[teams.index(t)], abs=1e-6)
    assert h == pytest.approx(x[-1], abs=1e-6)
    assert got["A"][0] == 3 and got["D"][0] == 2


def test_form_uses_only_earlier_days(spark):
    rows = [
        (1, "A", 80, "B", 70, "01/10/2024 - 18:00"),
        (2, "A", 80, "B", 90, "01/10/2024 - 20:00"),
        (3, "B", 70, "A", 60, "02/10/2024 - 18:00"),
    ]
    feats = {r["game_id"]: r for r in models.home_win_features(_games(spark, rows)).collect()}
    assert feats[1]["rate_diff"] == 0.0 and feats[2]["rate_diff"] == 0.0
    # Before day two, A and B are 1-1 with margins +10-10 = 0 each.
    assert feats[3]["rate_diff"] == 0.0 and feats[3]["margin_diff"] == 0.0


def test_home_win_model_scores_every_later_game(spark, sf001):
    from courtside.sources.tables import game_log

    games = game_log(spark, sf001)
    scored = models.home_win_model(games).collect()
    feats = models.home_win_features(games).where("played_at >= '2025-07-01'").count()
    assert len(scored) == feats and all(0.0 < r["p_home_win"] < 1.0 for r in scored)


def test_identity_splits_namesakes_and_links_transfers(spark):
    games = _games(spark, [
        (1, "X", 1, "Y", 0, "01/01/2024 - 10:00"), (2, "X", 1, "Y", 0, "01/02/2024 - 10:00"),
        (3, "Z", 1, "W", 0, "01/03/2024 - 10:00"), (4, "Z", 1, "W", 0, "01/04/2024 - 10:00"),
    ])
    lines = spark.createDataFrame(
        [(1, "X", "Pérez, A."), (2, "X", "PÉREZ,  A."), (3, "Z", "Pérez, A."), (4, "Z", "Pérez, A."),
         (1, "Y", "Pérez, A."), (2, "Y", "Pérez, A.")],
        "game_id long, team string, player string",
    )
    ids = {(r["team"], r["player"]): r["player_id"] for r in models.player_identity(lines, games).collect()}
    # X and Y overlap in time: namesakes. Z starts after both ended: the first of them moved.
    assert ids[("X", "Pérez, A.")] == ids[("X", "PÉREZ,  A.")]
    assert ids[("X", "Pérez, A.")] != ids[("Y", "Pérez, A.")]
    assert ids[("Z", "Pérez, A.")] == ids[("X", "Pérez, A.")]


def test_identity_keeps_returning_players_and_counts_every_line(spark):
    games = _games(spark, [
        (n, "X", 1, "Y", 0, f"{day} - 10:00")
        for n, day in enumerate(["01/01/2024", "08/01/2024", "05/02/2024", "12/02/2024", "04/03/2024", "11/03/2024"])
    ])
    lines = spark.createDataFrame(
        # Ruiz plays for X, then Y, then X again; Sanz for X and Y at once, twice.
        [(n, "XXYYXX"[n], "Ruiz, B.") for n in range(6)]
        + [(n, team, "Sanz, C.") for n in (0, 1, 4, 5) for team in "XY"]
        # A line without a team, one of an unknown game, and a name that has no other.
        + [(2, None, "Ruiz, B."), (99, "X", "Ruiz, B."), (99, None, "Vega, D.")],
        "game_id long, team string, player string",
    )
    found = models.player_identity(lines, games).collect()
    assert sum(r["lines"] for r in found) == lines.count()
    ids = {}
    for r in found:
        ids.setdefault((r["player"], r["team"]), set()).add(r["player_id"])
    assert set.union(*(v for (name, _), v in ids.items() if name == "Ruiz, B.")) == {"RUIZ, B.#1"}
    assert ids["Sanz, C.", "X"] != ids["Sanz, C.", "Y"]
    assert all(len(v) == 1 for v in ids.values()) and ("Vega, D.", None) in ids


def _held_out_errors(spark, games, lines):
    """Squared errors of the forecast and of the league mean on each player's
    first game after 2025-07-01, forecasting from the earlier lines only."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from courtside.functions.cells import played_at_timestamp

    days = games.select("game_id", F.to_date(played_at_timestamp(F.col("played_at"))).alias("day")).groupBy(
        "game_id").agg(F.max("day").alias("day"))
    dated = lines.where("player IS NOT NULL AND points IS NOT NULL").join(days, "game_id")
    cut = F.to_date(F.lit("2025-07-01"))
    history_ids = dated.where(F.col("day") < cut).select("game_id").distinct()
    forecast = models.player_points_forecast(lines.join(history_ids, "game_id", "left_semi"), games)
    first_after = Window.partitionBy("player").orderBy("day", "game_id")
    actual = dated.where(F.col("day") >= cut).withColumn("n", F.row_number().over(first_after)).where("n = 1")
    league_mean = dated.where(F.col("day") < cut).agg(F.avg("points")).first()[0]
    return actual.join(forecast, "player").select(
        F.pow(F.col("points") - F.col("forecast_points"), 2).alias("err"),
        F.pow(F.col("points") - F.lit(league_mean), 2).alias("base"),
    ).agg(F.avg("err").alias("err"), F.avg("base").alias("base"), F.count(F.lit(1)).alias("n")).first()


def test_forecast_is_no_worse_than_the_league_mean_on_held_out_games(spark, data_root):
    # In the stored tables players barely differ, so the forecast must fall
    # back on the league mean rather than chase noise.
    import os

    from courtside.sources.tables import game_log, player_box

    folder = os.path.join(data_root, "sf0.1")
    scored = _held_out_errors(spark, game_log(spark, folder), player_box(spark, folder))
    assert scored["n"] > 100 and scored["err"] <= scored["base"] * 1.005


def test_forecast_beats_the_league_mean_when_players_differ(spark):
    # Made-up league: 40 players with scoring levels 2..21 points, 30 games each.
    import random

    rng = random.Random(3)
    game_rows, line_rows = [], []
    for g in range(60):
        month, day = 1 + g // 28 * 6, 1 + g % 28
        game_rows.append((g, "H", 1, "A", 0, f"{day:02d}/{month:02d}/2025 - 18:00"))
        for p in range(40):
            if (g + p) % 2 == 0:
                line_rows.append((g, f"P{p}", max(0, int(rng.gauss(2 + p / 2, 3)))))
    games = _games(spark, game_rows)
    lines = spark.createDataFrame(line_rows, "game_id long, player string, points int")
    scored = _held_out_errors(spark, games, lines)
    assert scored["n"] == 40 and scored["err"] < 0.7 * scored["base"]


def test_layout_drift_counts_failures_by_kind(spark):
    import datetime

    from courtside.operators import crawl, pages
    from courtside.schema import CAPTURE_SCHEMA
    from tests import pages_fixture as fx

    t0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(i, f"https://example.test/game/{i}", 200, t0 + datetime.timedelta(hours=i), html)
            for i, html in enumerate([fx.page(), fx.page(pista=""), fx.page(pista=""),
                                      fx.with_cell(5, "3/7"), fx.page(spans="<span>1</span>")])]
    captures = spark.createDataFrame(rows, CAPTURE_SCHEMA)
    fields = crawl.parse_captures(captures, only_ok=True, carry=("url", "fetched_at"))
    drift = pages.layout_drift(pages.with_checks(fields)).collect()
    got = {r["kind"]: r["pages"] for r in drift}
    # All five pages fall in the last week of fetches.
    assert all(r["recent_pages"] == r["pages"] and r["recent_share"] == r["pages"] / 5 for r in drift)
    assert got == {
        "a header element is missing": 2,
        "a player row has a malformed shot cell or is not N values wide": 1,
        "fewer than eight period spans": 1,
    }
