from collections import Counter

from courtside.operators import joins
from courtside.operators.minutes import PLAYER_MINUTES_SHARE_SQL, player_minutes_share
from courtside.operators.quarantine import QUARANTINE_COUNTS_SQL, judge_exports
from courtside.plans import quarantine
from courtside.schema import EXPORT_TABLES
from courtside.sources.tables import player_box, read_table, team_box
from tests import league
from tests.helpers import assert_same_rows


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_counts_match_sql(spark, odd):
    assert_same_rows(quarantine.quarantine_exports(spark, odd), odd, QUARANTINE_COUNTS_SQL)


def test_clean_and_bad_rows_are_the_input_and_clean_ones_stay_clean(spark, odd, scratch):
    stored = {table: read_table(spark, odd, table) for table in EXPORT_TABLES}
    quarantine.write_quarantine(stored, f"{scratch}/first")
    clean = {table: quarantine.clean_rows(spark, f"{scratch}/first", table) for table in stored}
    for table, df in stored.items():
        bad = quarantine.quarantined_rows(spark, f"{scratch}/first", table)
        assert bad.count() and bag(clean[table]) + bag(bad.drop("table", "reason")) == bag(df)
    quarantine.write_quarantine(clean, f"{scratch}/second")
    for table, df in clean.items():
        assert quarantine.quarantined_rows(spark, f"{scratch}/second", table).count() == 0
        assert quarantine.clean_rows(spark, f"{scratch}/second", table).count() == df.count()


def test_the_first_reason_that_fits(spark, scratch):
    games, lines = league.games(spark), league.lines(spark)
    # Made-up faults: game 1 stored twice alike, game 2 with another venue.
    other = games.where("game_id = 2").replace({"R1": "R9"}, subset=["referee_1"])
    games = games.unionByName(games.where("game_id = 1")).unionByName(other)
    stray = lines.where("game_id = 3").limit(1).replace(3, 77, subset=["game_id"])
    foreign = lines.where("game_id = 3").limit(1).replace("ALPHA", "alpha", subset=["team"])
    lines = lines.unionByName(stray).unionByName(foreign).unionByName(foreign)
    quarantine.write_quarantine(
        {"game_log": games, "player_box": lines, "team_box": league.team_totals(spark).limit(0)}, scratch + "/q"
    )

    def reasons(table):
        return Counter((r.game_id, r.reason) for r in quarantine.quarantined_rows(spark, scratch + "/q", table).collect())

    assert reasons("game_log") == {(1, "repeat"): 1, (2, "conflict"): 2}
    assert reasons("player_box") == {
        (2, "conflict"): 2, (77, "no_game"): 1, (3, "no_team"): 1, (3, "repeat"): 1
    }
    assert reasons("team_box") == {} and quarantine.clean_rows(spark, scratch + "/q", "team_box").count() == 0


def test_minutes_share_matches_sql(spark, odd):
    assert_same_rows(player_minutes_share(player_box(spark, odd), team_box(spark, odd)), odd, PLAYER_MINUTES_SHARE_SQL)


def test_shares_of_a_team_add_up_to_one(spark, odd):
    shares = {}
    rows = player_minutes_share(player_box(spark, odd), team_box(spark, odd)).where("share IS NOT NULL")
    for r in rows.collect():
        shares[r.game_id, r.team] = shares.get((r.game_id, r.team), 0) + r.share
    assert shares and all(abs(total - 1) < 1e-9 for total in shares.values())


def line_scans(df):
    """How often the plan reads the stored player lines."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan" in row and "player_box" in row for row in plan.splitlines())


def test_player_lines_are_read_once_however_many_games_there_are(spark, odd, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    games, lines, totals = (read_table(spark, odd, t) for t in ("game_log", "player_box", "team_box"))
    assert line_scans(player_minutes_share(lines, totals)) == 1
    assert line_scans(judge_exports(games, lines, totals)["player_box"]) == 1
