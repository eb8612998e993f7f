"""Team and player models fitted as Spark jobs.

* ``team_ratings``: least-squares margin ratings with one home advantage,
  solved by conjugate gradients on the normal equations. The equations are
  first reduced to one row per pair of teams that met (and one per team),
  so every iteration is a join and an aggregate over that small table; the
  games themselves are read once.
* ``home_win_model``: logistic regression (Spark ML) on each team's form
  before the day of the game: record and margin per game so far. Form is a
  running sum over (team, day) totals, so a team that plays a large share of
  all games never puts its games in one task.
* ``player_points_forecast``: a recency-weighted mean of a player's points
  shrunk towards the league mean by the estimated between-player variance,
  from one aggregate (no per-player window).
* ``player_identity``: spelling-insensitive names split into stints per
  team; stints that follow each other in time are one player (a transfer or a
  return), overlapping ones are namesakes.
"""

from __future__ import annotations

import math
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.cells import played_at_timestamp
from courtside.operators.joins import attach_per_key
from courtside.operators.quality import name_key
from courtside.workspace import cut_lineage

# Days without a game after which a player's time at a team counts as over.
BREAK_DAYS = 28


def usable_games(games: DataFrame) -> DataFrame:
    """Distinct game rows with both scores and two different named teams."""
    return games.where(
        F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & (F.col("home_team") != F.col("away_team"))
    ).dropDuplicates()


def rated_games(games: DataFrame) -> DataFrame:
    """(home, away, margin) of every usable game row."""
    return usable_games(games).select(
        F.col("home_team").alias("home"),
        F.col("away_team").alias("away"),
        (F.col("home_score") - F.col("away_score")).cast("double").alias("margin"),
    )


def _normal_equations(games: DataFrame):
    """Pair and team tables of the normal equations of the rating fit.

    Unknowns: one rating per team and the home advantage h. For team t:
    n_t r_t - sum_o c_to r_o + d_t h = b_t, with n_t its games, c_to the games
    of t against o, d_t home games minus away games and b_t its summed
    margins (from its own side). For h: sum_t d_t r_t + G h = B.
    """
    pairs = games.groupBy("home", "away").agg(F.count(F.lit(1)).alias("c"))
    edges = (
        pairs.select(F.col("home").alias("team"), F.col("away").alias("opp"), "c")
        .unionByName(pairs.select(F.col("away").alias("team"), F.col("home").alias("opp"), "c"))
        .groupBy("team", "opp")
        .agg(F.sum("c").cast("double").alias("c"))
    )
    sides = games.select(
        F.inline(
            F.array(
                F.struct(F.col("home").alias("team"), F.lit(1.0).alias("side"), F.col("margin").alias("m")),
                F.struct(F.col("away").alias("team"), F.lit(-1.0).alias("side"), (-F.col("margin")).alias("m")),
            )
        )
    )
    teams = sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("side").alias("d"),
        F.sum("m").alias("b"),
    )
    totals = games.agg(F.count(F.lit(1)).cast("double").alias("g"), F.sum("margin").alias("bh")).first()
    return cut_lineage(edges), cut_lineage(teams), float(totals["g"] or 0.0), float(totals["bh"] or 0.0)


def team_ratings(games: DataFrame, tolerance: float = 1e-12, max_iterations: int | None = None) -> DataFrame:
    """(team, games, rating) of the minimum-norm least-squares margin fit.

    Minimises sum over games of (margin - (r_home - r_away + h))^2; among all
    minimisers the one with the smallest sum of squares of ratings and h is
    taken, which conjugate gradients started at zero converge to. Ratings of
    each group of teams linked by games then sum to zero. The fitted home
    advantage itself is returned by ``fit_team_ratings``.
    """
    ratings, _h = fit_team_ratings(games, tolerance, max_iterations)
    return ratings


def fit_team_ratings(games: DataFrame, tolerance: float = 1e-12, max_iterations: int | None = None):
    """Conjugate-gradient fit; returns (DataFrame of team, games, rating; home advantage)."""
    rated = rated_games(games)
    edges, teams, g, bh = _normal_equations(rated)
    n_teams = teams.count()
    limit = max_iterations or 10 * (n_teams + 1) + 10

    # Columns: team, games, n, d, x (solution), res (residual), p (direction).
    state = teams.select(
        "team",
        "games",
        F.col("games").cast("double").alias("n"),
        "d",
        F.lit(0.0).alias("x"),
        F.col("b").alias("res"),
        F.col("b").alias("p"),
    )
    state = cut_lineage(state)
    x_h, res_h, p_h = 0.0, bh, bh

    def dot(col_a: str, col_b: str, df: DataFrame) -> float:
        value = df.agg(F.sum(F.col(col_a) * F.col(col_b))).first()[0]
        return float(value or 0.0)

    rs = dot("res", "res", state) + res_h * res_h
    norm_b = math.sqrt(rs)
    for _ in range(limit):
        if norm_b == 0.0 or math.sqrt(rs) <= tolerance * norm_b:
            break
        # A p for the team rows (a join over the pair table) and for h.
        neighbours = edges.join(
            state.select(F.col("team").alias("opp"), F.col("p").alias("p_opp")), "opp"
        ).groupBy("team").agg(F.sum(F.col("c") * F.col("p_opp")).alias("cp"))
        with_ap = state.join(neighbours, "team", "left").withColumn(
            "ap", F.col("n") * F.col("p") - F.coalesce(F.col("cp"), F.lit(0.0)) + F.col("d") * F.lit(p_h)
        ).drop("cp")
        sums = with_ap.agg(F.sum(F.col("p") * F.col("ap")), F.sum(F.col("d") * F.col("p"))).first()
        ap_h = float(sums[1] or 0.0) + g * p_h
        p_ap = float(sums[0] or 0.0) + p_h * ap_h
        if p_ap <= 0.0:
            break
        alpha = rs / p_ap
        new_res = F.col("res") - F.lit(alpha) * F.col("ap")
        x_h += alpha * p_h
        res_h -= alpha * ap_h
        rs_new = float(with_ap.agg(F.sum(new_res * new_res)).first()[0] or 0.0) + res_h * res_h
        beta = rs_new / rs
        # One materialised state per iteration keeps the lineage short.
        state = cut_lineage(
            with_ap.select(
                "team", "games", "n", "d",
                (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
                new_res.alias("res"),
                (new_res + F.lit(beta) * F.col("p")).alias("p"),
            )
        )
        p_h = res_h + beta * p_h
        rs = rs_new
    else:
        raise RuntimeError(f"team ratings did not converge in {limit} iterations")
    ratings = state.select("team", F.col("games").cast("long").alias("games"), F.col("x").alias("rating"))
    return ratings, x_h


def _scored_games(games: DataFrame) -> DataFrame:
    """Game ids stored as one distinct row with both scores and a parsable date."""
    versions = games.dropDuplicates()
    single = versions.groupBy("game_id").agg(F.count(F.lit(1)).alias("_versions")).where("_versions = 1")
    typed = versions.join(single, "game_id", "left_semi").select(
        "game_id",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        played_at_timestamp(F.col("played_at")).alias("played_at"),
    )
    return typed.where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & F.col("played_at").isNotNull()
    ).withColumn("day", F.to_date("played_at"))


def team_form(games: DataFrame) -> DataFrame:
    """(team, day, games_before, wins_before, margin_before) for each day a team played.

    Daily totals per team are summed over all earlier days; only the few
    rows of one team's playing days meet in a window, never its games.
    """
    sides = games.select(
        "day",
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team").alias("team"),
                    (F.col("home_score") > F.col("away_score")).cast("int").alias("win"),
                    (F.col("home_score") - F.col("away_score")).alias("margin"),
                ),
                F.struct(
                    F.col("away_team").alias("team"),
                    (F.col("away_score") > F.col("home_score")).cast("int").alias("win"),
                    (F.col("away_score") - F.col("home_score")).alias("margin"),
                ),
            )
        ),
    ).where(F.col("team").isNotNull())
    daily = sides.groupBy("team", "day").agg(
        F.count(F.lit(1)).alias("g"), F.sum("win").alias("w"), F.sum("margin").alias("m")
    )
    before = Window.partitionBy("team").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "team",
        "day",
        F.coalesce(F.sum("g").over(before), F.lit(0)).alias("games_before"),
        F.coalesce(F.sum("w").over(before), F.lit(0)).alias("wins_before"),
        F.coalesce(F.sum("m").over(before), F.lit(0)).alias("margin_before"),
    )


def home_win_features(games: DataFrame) -> DataFrame:
    """Scored games with both teams' form before the game day and the label."""
    scored = _scored_games(games)
    form = team_form(scored)

    def side(prefix: str) -> DataFrame:
        return form.select(
            F.col("team").alias(f"{prefix}_team"),
            "day",
            # Smoothed towards an even record by two virtual games.
            ((F.col("wins_before") + 1.0) / (F.col("games_before") + 2.0)).alias(f"{prefix}_rate"),
            (F.col("margin_before") / (F.col("games_before") + 2.0)).alias(f"{prefix}_margin"),
        )

    joined = scored.join(side("home"), ["home_team", "day"], "left").join(side("away"), ["away_team", "day"], "left")
    return joined.select(
        "game_id",
        "played_at",
        (F.col("home_score") > F.col("away_score")).cast("double").alias("label"),
        F.coalesce(F.col("home_rate") - F.col("away_rate"), F.lit(0.0)).alias("rate_diff"),
        F.coalesce(F.col("home_margin") - F.col("away_margin"), F.lit(0.0)).alias("margin_diff"),
    )


def home_win_model(games: DataFrame, split_day: str = "2025-07-01") -> DataFrame:
    """(game_id, p_home_win) for games from ``split_day`` on, from a model
    trained on the earlier games."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    features = home_win_features(games)
    assembled = VectorAssembler(inputCols=["rate_diff", "margin_diff"], outputCol="features").transform(features)
    cut = F.lit(split_day).cast("timestamp_ntz")
    train = assembled.where(F.col("played_at") < cut)
    test = assembled.where(F.col("played_at") >= cut)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(train)
    scored = model.transform(test)
    from pyspark.ml.functions import vector_to_array

    return scored.select("game_id", vector_to_array("probability").getItem(1).alias("p_home_win"))


def player_points_forecast(lines: DataFrame, games: DataFrame, half_life_days: float = 365.0) -> DataFrame:
    """(player, games, last_played, forecast_points, shrink) for every named player.

    The forecast of a player's next game is their recency-weighted mean
    points (weight 2^(-age / half_life_days), age in days before the last
    day in the data), shrunk towards the league mean: with w the player's
    summed weight and k = within-player variance / between-player variance
    (method of moments over all players), forecast = (sum(w * points) + k *
    league_mean) / (w + k), and ``shrink`` = k / (w + k). When players do
    not differ beyond chance, k is infinite and every forecast is the league
    mean. Per-player sums are one aggregate with a partial step; the
    variances are aggregates of that per-player table.
    """
    days = games.select("game_id", F.to_date(played_at_timestamp(F.col("played_at"))).alias("day")).where(
        F.col("day").isNotNull()
    ).groupBy("game_id").agg(F.max("day").alias("day"))
    scored = lines.where(F.col("player").isNotNull() & F.col("points").isNotNull()).select(
        "game_id", "player", "points"
    )
    # A game stored many times must not put all its lines in one task.
    dated = attach_per_key(scored, days, ["game_id"])
    last_day = dated.agg(F.max("day")).first()[0]
    if last_day is None:
        return dated.select(
            "player",
            F.lit(0).cast("long").alias("games"),
            F.col("day").alias("last_played"),
            F.lit(None).cast("double").alias("forecast_points"),
            F.lit(None).cast("double").alias("shrink"),
        ).limit(0)
    age = F.datediff(F.lit(last_day), F.col("day"))
    weight = F.pow(F.lit(2.0), -age / F.lit(half_life_days))
    per_player = cut_lineage(
        dated.groupBy("player").agg(
            F.count(F.lit(1)).alias("games"),
            F.max("day").alias("last_played"),
            F.avg("points").alias("mean"),
            F.var_samp("points").alias("var"),
            F.sum(weight * F.col("points")).alias("wp"),
            F.sum(weight).alias("w"),
        )
    )
    moments = per_player.agg(
        (F.sum((F.col("games") - 1) * F.col("var")) / F.sum(F.col("games") - 1)).alias("within"),
        F.var_samp("mean").alias("var_means"),
        F.avg(1.0 / F.col("games")).alias("inv_n"),
        (F.sum(F.col("games") * F.col("mean")) / F.sum("games")).alias("league"),
    ).first()
    league = float(moments["league"])
    within = float(moments["within"] or 0.0)
    between = float(moments["var_means"] or 0.0) - within * float(moments["inv_n"] or 0.0)
    if between > 0.0:
        k = F.lit(within / between)
        forecast = (F.col("wp") + k * F.lit(league)) / (F.col("w") + k)
        shrink = k / (F.col("w") + k)
    else:
        forecast, shrink = F.lit(league), F.lit(1.0)
    return per_player.select(
        "player",
        "games",
        "last_played",
        forecast.cast("double").alias("forecast_points"),
        shrink.cast("double").alias("shrink"),
    )


def _assign_players(stints: pa.Table) -> pa.Table:
    """Numbers the players of one name; rows of one stint get the same number."""
    rows = stints.select(["team", "stint", "first_played", "last_played"]).to_pylist()
    keys = [tuple(r.values()) for r in rows]

    def order(key: tuple) -> tuple:
        team, stint, first, _ = key
        return team is None or first is None, first or date.min, team or "", stint

    last_day: list[date] = []
    teams: list[set] = []
    number = {}
    for key in sorted(set(keys), key=order):
        team, _, first, last = key
        anyone = team is None or first is None
        free = [p for p, day in enumerate(last_day) if anyone or day < first]
        known = [p for p in free if team in teams[p]]
        if free:
            player = max(known or free, key=lambda p: (last_day[p], -p))
        else:
            player = len(last_day)
            last_day.append(date.min)
            teams.append(set())
        last_day[player] = max(last_day[player], last or date.min)
        teams[player].add(team)
        number[key] = player + 1
    return stints.append_column("person", pa.array([number[k] for k in keys], pa.int32()))


def player_identity(lines: DataFrame, games: DataFrame, break_days: int = BREAK_DAYS) -> DataFrame:
    """Stable player ids over spellings and teams.

    A name key ignores case, spacing and U+00B4. Its games for one team form
    stints, which end after ``break_days`` days without a game. In order of
    their first day, stints go to a player of that name who is free by then:
    one who has played for the team before (a return), else the one who played
    last (a transfer). If nobody is free, it is a namesake. Lines without a
    team or a day can't tell namesakes apart and go to a player who has such
    lines or that team, else to the one who played last.
    Columns: player (as stored), team, name_key, player_id, lines,
    first_played, last_played (of the stints).
    """
    days = games.select("game_id", F.to_date(played_at_timestamp(F.col("played_at"))).alias("day")).groupBy(
        "game_id"
    ).agg(F.max("day").alias("day"))
    named = lines.where(F.col("player").isNotNull()).select(
        "game_id", "team", "player", name_key(F.col("player")).alias("name_key")
    )
    # One row per spelling and day: a window never sees more than a calendar of them.
    played = (
        attach_per_key(named, days, ["game_id"], how="left")
        .groupBy("name_key", "team", "player", "day")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    by_day = Window.partitionBy("name_key", "team").orderBy(F.col("day").asc_nulls_last())
    stint = Window.partitionBy("name_key", "team", "stint")
    pause = F.date_diff("day", F.lag("day").over(by_day))
    stints = (
        played.withColumn("pause", pause)
        .withColumn("stint", F.sum(F.when(F.col("pause") > break_days, 1).otherwise(0)).over(by_day))
        .withColumn("first_played", F.min("day").over(stint))
        .withColumn("last_played", F.max("day").over(stint))
        .groupBy("name_key", "team", "stint", "player", "first_played", "last_played")
        .agg(F.sum("lines").alias("lines"))
    )
    numbered = stints.groupBy("name_key").applyInArrow(
        _assign_players, T.StructType([*stints.schema.fields, T.StructField("person", T.IntegerType())])
    )
    player_id = F.concat_ws("#", F.col("name_key"), F.col("person").cast("string"))
    return (
        numbered.groupBy("player", "team", "name_key", player_id.alias("player_id"))
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first_played").alias("first_played"),
            F.max("last_played").alias("last_played"),
        )
    )
