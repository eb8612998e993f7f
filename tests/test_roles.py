import numpy as np
import pytest

from courtside.operators.roles import player_roles
from courtside.operators.similar import player_profiles
from courtside.sources.tables import player_box


def spread(points, group):
    return sum(((points[group == g] - points[group == g].mean(0)) ** 2).sum() for g in set(group))


def plain_grouping(points, k, starts):
    """The smallest spread over many plain k-means runs."""
    draw, best = np.random.default_rng(5), np.inf
    for _ in range(starts):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(100):
            group = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)
            moved = np.array([points[group == g].mean(0) if (group == g).any() else centres[g] for g in range(k)])
            if np.allclose(moved, centres):
                break
            centres = moved
        best = min(best, spread(points, group))
    return best


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_roles_are_as_tight_as_they_can_be(spark, request, name):
    lines = player_box(spark, request.getfixturevalue(name))
    profiles = {r.player: r.vector for r in player_profiles(lines).collect()}
    roles = {r.player: r.role for r in player_roles(lines).collect()}
    assert roles.keys() == profiles.keys() and set(roles.values()) == set(range(1, 6))
    points, group = np.array([profiles[p] for p in roles]), np.array(list(roles.values()))
    assert spread(points, group) <= 1.05 * plain_grouping(points, 5, 60)
    centres = np.array([points[group == g].mean(0) for g in range(1, 6)])
    nearest = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1) + 1
    assert (nearest != group).sum() <= np.ceil(len(points) / 1000)


def test_few_profiles_are_roles_of_their_own(spark):
    stats = "points reb_total assists steals blocks turnovers fg2_att fg3_att fg2_made fg3_made ft_att ft_made".split()
    rows = [(p, *[v] * 12) for p, v in [("a", 1), ("b", 1), ("c", 2), ("d", 5), (None, 9), ("idle", None)]]
    lines = spark.createDataFrame(rows, "player string, " + ", ".join(f"{s} int" for s in stats))
    roles = {r.player: r.role for r in player_roles(lines).collect()}
    assert roles.keys() == {"a", "b", "c", "d"} and roles["a"] == roles["b"]
    assert set(roles.values()) == {1, 2, 3}
    assert player_roles(lines.limit(0)).count() == 0
