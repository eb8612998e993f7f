import random

from pyspark.sql import functions as F

from courtside.operators import approx
from courtside.sources.tables import player_box


def test_distinct_players_within_five_percent(spark, odd):
    lines = player_box(spark, odd)
    exact = {r["team"]: r["n"] for r in lines.groupBy("team").agg(F.countDistinct("player").alias("n")).collect()}
    for r in approx.approx_distinct_players(lines).collect():
        assert abs(r["players"] - exact[r["team"]]) <= 0.05 * exact[r["team"]]


def test_quantiles_within_rank_tolerance(spark, odd):
    lines = player_box(spark, odd)
    values = {}
    for r in lines.where("points IS NOT NULL").select("team", "points").collect():
        values.setdefault(r["team"], []).append(r["points"])
    for r in approx.approx_points_quantiles(lines).collect():
        vals = sorted(values[r["team"]])
        n = len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_scorers_are_exact(spark, odd):
    lines = player_box(spark, odd)
    totals = {}
    for r in lines.where("player IS NOT NULL AND points IS NOT NULL").collect():
        totals[r["player"]] = totals.get(r["player"], 0) + r["points"]
    got = approx.approx_top_scorers(lines).orderBy("rank").collect()
    best = sorted(totals.values(), reverse=True)
    assert len(got) == 20 and len({r["player"] for r in got}) == 20
    for r in got:
        assert r["est_points"] == totals[r["player"]] and totals[r["player"]] >= 0.99 * best[19]


def test_top_scorers_count_players_without_points(spark):
    lines = spark.createDataFrame(
        [("A", 10), ("A", None), ("B", None), (None, 50)], "player string, points int"
    )
    got = [(r["rank"], r["player"], r["est_points"]) for r in approx.approx_top_scorers(lines).orderBy("rank").collect()]
    assert got == [(1, "A", 10.0), (2, "B", 0.0)]
