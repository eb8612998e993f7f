import random

import numpy as np
import pytest

from courtside.operators.neighbours import nearest_points
from courtside.operators.similar import SIMILAR_PLAYERS_SQL, similar_players
from courtside.sources.tables import player_box
from tests.helpers import assert_same_rows


def plain_nearest(points, k):
    names = sorted(points)
    vectors = np.array([points[n] for n in names])
    found = {}
    for i, name in enumerate(names):
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        distance[i] = np.inf
        order = np.argsort(distance, kind="stable")[:k]
        found[name] = [(names[j], distance[j]) for j in order if np.isfinite(distance[j])]
    return found


@pytest.mark.parametrize("cell_size", [10_000, 40])
def test_no_nearer_point_is_missed(spark, cell_size):
    # Two clouds, one of them dense, points on a line, and far outliers.
    draw = np.random.default_rng(1)
    cloud = np.concatenate([
        draw.normal(0, 1, (500, 3)), draw.normal(4, 0.01, (400, 3)),
        np.stack([np.arange(100.0) % 50, np.arange(100.0) // 50, np.zeros(100)], 1),
        [[1e6, 0, 0], [-1e6, 5, 5]],
    ])
    points = {f"p{i:04d}": v.tolist() for i, v in enumerate(cloud)}
    table = spark.createDataFrame(list(points.items()), "point string, vector array<double>").repartition(4)
    found = {}
    for r in nearest_points(table, 5, cell_size=cell_size).collect():
        found.setdefault(r.point, []).append((r.distance, r.neighbour))
    expected = plain_nearest(points, 5)
    assert found.keys() == expected.keys()
    for name, rows in found.items():
        # Rounding may swap points at the same distance.
        assert [d for d, _ in sorted(rows)] == pytest.approx([d for _, d in expected[name]], rel=1e-9)


def test_matches_sql(spark, odd):
    assert_same_rows(similar_players(player_box(spark, odd)), odd, SIMILAR_PLAYERS_SQL)


STATS = ["points", "reb_total", "assists", "steals", "blocks", "turnovers", "fg2_att", "fg3_att", "fg2_made", "fg3_made", "ft_att", "ft_made"]


def test_players_with_the_same_profile_come_by_name(spark):
    # Made-up lines: 60 players alike, some others, one never on court.
    draw = random.Random(4)
    rows = [(f"same{i:02d}", *[1] * 12) for i in range(60)]
    rows += [(f"x{i}", *[draw.randrange(9) for _ in range(11)], 1) for i in range(30)]
    rows += [("idle", *[None] * 12), (None, *[5] * 12)]
    lines = spark.createDataFrame(rows, "player string, " + ", ".join(f"{s} int" for s in STATS))
    found = {(r.player, r.rank): (r.similar_player, r.distance) for r in similar_players(lines, cell_size=8).collect()}
    assert len(found) == 90 * 5 and not any("idle" in k for k, _ in found)
    assert [found["same03", k] for k in range(1, 6)] == [(f"same{i:02d}", 0.0) for i in (0, 1, 2, 4, 5)]
    assert [found["same50", k][0] for k in range(1, 6)] == [f"same{i:02d}" for i in range(5)]
    two = lines.where("player IN ('same00', 'x1')")
    assert {(r.player, r.rank, r.similar_player) for r in similar_players(two).collect()} == {
        ("same00", 1, "x1"), ("x1", 1, "same00")}
    assert similar_players(lines.limit(0)).collect() == []
