"""Column profiles: made-up values, and the exported tables against a plain count."""

from courtside.operators.profile import profile_columns
from courtside.plans.exports import export_profile
from courtside.sources.tables import team_box


def test_types_and_distinct_values(spark):
    rows = [
        ("00", "1.50", "62,5", None, "1", "-0"),
        ("0", "1.5", "62,5", "", "a", "0"),
        ("+5", "10", "7", None, "01", "-10"),
        ("5", "-0.0", "", None, "1\n", "10"),
    ]
    table = spark.createDataFrame(rows, "i string, d string, c string, e string, `t.x` string, s string")
    got = sorted(tuple(r) for r in profile_columns(table).collect())
    assert got == [
        (1, "i", "integer", 4, 2),
        (2, "d", "decimal", 4, 3),
        (3, "c", "text", 3, 2),
        (4, "e", "text", 0, 0),
        (5, "t.x", "text", 4, 4),
        (6, "s", "integer", 4, 3),
    ]
    assert {(r["type"], r["filled"]) for r in profile_columns(table.limit(0)).collect()} == {("text", 0)}


def test_profile_of_the_exports(spark, odd):
    got = {(r["table"], r["position"]): r for r in export_profile(spark, odd).collect()}
    totals = team_box(spark, odd)
    points = [r[0] for r in totals.select("points").collect() if r[0] is not None]
    at = totals.columns.index("points") + 1
    found = got[("team_box", at)]
    assert (found["type"], found["filled"], found["distinct"]) == ("integer", len(points), len(set(points)))
    assert {t for t, _ in got} == {"game_log", "player_box", "team_box"}
