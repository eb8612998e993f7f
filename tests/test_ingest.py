import datetime

import pytest
from pyspark.sql import functions as F

from courtside.operators import crawl
from courtside.plans import ingest
from courtside.schema import CAPTURE_SCHEMA, CRAWL_RANGE_SCHEMA
from tests import pages_fixture as fx

BASE = "https://example.test/game/"
T0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


def _captures(spark):
    rows, cid = [], 100
    for gid, (html, status, _cls) in sorted(fx.VARIANTS.items()):
        if status is None and html is None:
            continue
        rows.append((cid, f"{BASE}{gid}", status, T0 + datetime.timedelta(hours=gid), html))
        cid += 1
    # A late-arriving, older failed fetch of game 1 must not replace its newer capture,
    # and a newer 200 fetch of game 21 replaces nothing because a 404 is newer still.
    rows.append((cid, f"{BASE}1", 503, T0 - datetime.timedelta(days=1), None))
    rows.append((cid + 1, f"{BASE}21", 200, T0, fx.page()))
    # A capture of a URL no range lists is ignored.
    rows.append((cid + 2, "https://example.test/other/1", 200, T0, fx.page()))
    return spark.createDataFrame(rows, CAPTURE_SCHEMA)


def _ranges(spark):
    rows = [
        (1, 1, "2025-2026", BASE, 1, 20, None),
        (2, 1, "2025-2026", BASE, 15, 26, 30),  # overlaps the first range
        (3, 1, "2025-2026", BASE, 40, 40, None),  # empty
    ]
    return spark.createDataFrame(rows, CRAWL_RANGE_SCHEMA)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ingest"))
    ingest.run_ingest(_ranges(spark), _captures(spark), out)
    return {n: ingest.read_output(spark, out, n) for n in ingest.OUTPUT_TABLES}


def test_frontier_is_half_open_and_unique(spark):
    ids = [r["game_id"] for r in crawl.game_frontier(_ranges(spark)).collect()]
    assert sorted(ids) == list(range(1, 26))


def test_each_id_has_its_expected_outcome(run):
    got = {r["game_id"]: r["error_class"] for r in run["outcomes"].collect()}
    assert got == {gid: v[2] for gid, v in fx.VARIANTS.items()}


def test_games_and_rejects_partition_the_frontier(run):
    games = {r["game_id"] for r in run["games"].collect()}
    rejects = {r["game_id"] for r in run["rejects"].collect()}
    assert not games & rejects and games | rejects == set(fx.VARIANTS)
    children = {r["game_id"] for r in run["player_stats"].collect()} | {r["game_id"] for r in run["team_stats"].collect()}
    assert not children & rejects


def test_golden_rows(run):
    assert tuple(run["games"].where("game_id = 1").first()) == fx.EXPECTED_GAME
    assert [tuple(r) for r in run["player_stats"].where("game_id = 1").collect()] == [fx.EXPECTED_PLAYER]
    assert sorted(tuple(r) for r in run["team_stats"].where("game_id = 1").collect()) == fx.EXPECTED_TEAMS


def test_edge_cases(run):
    lines = run["player_stats"]
    assert lines.where("game_id = 2").first()["fg2_pct"] == "0"
    assert lines.where("game_id = 3").first()["fg2_pct"] == "42,9"
    assert lines.where("game_id = 11").first()["player"] == "PADDED, P."
    game13 = run["games"].where("game_id = 13").first()
    assert (game13["referee_1"], game13["referee_2"], game13["referee_3"]) == ("R1", None, "R3")
    game15 = run["games"].where("game_id = 15").first()
    assert (game15["home_periods"], game15["away_periods"]) == ("0,1,2,3", "4,5,6,7")
    assert run["player_stats"].where("game_id = 17").count() == 0
    assert run["team_stats"].where("game_id = 17").count() == 0
    assert sorted(r["team"] for r in run["team_stats"].where("game_id = 20").collect()) == ["ALPHA", "BETA", "BETA"]
    assert [r["team"] for r in lines.where("game_id = 20").orderBy("team").collect()] == ["ALPHA", "BETA"]
    assert run["games"].where("game_id = 25").first()["home_team"] == "AL´PHA"
    assert lines.where("game_id = 25").first()["player"] == "D'ARCO, A."


def test_outcome_counts_match_written_rows(run):
    counts = {r["game_id"]: (r["player_lines"], r["team_lines"]) for r in run["outcomes"].collect()}
    lines = run["player_stats"].groupBy("game_id").count().collect()
    teams = run["team_stats"].groupBy("game_id").count().collect()
    for r in lines:
        assert counts[r["game_id"]][0] == r["count"]
    for r in teams:
        assert counts[r["game_id"]][1] == r["count"]


def test_reject_statuses(run):
    got = {r["game_id"]: (r["error_class"], r["status"]) for r in run["rejects"].collect()}
    assert got[21] == ("http", 404) and got[22] == ("http", 500) and got[23] == ("unexpected", None)


def _table_bag(spark, out, name):
    return sorted(tuple(r) for r in ingest.read_output(spark, out, name).collect())


def test_resume_finishes_an_interrupted_run(spark, run, tmp_path):
    out = str(tmp_path / "resumed")
    # The interrupted run finished ids below 10; game 10 left part of its lines and no games row.
    done = F.col("game_id") < 10
    for name in ("games", "rejects", "outcomes", "team_stats"):
        run[name].where(done).write.parquet(f"{out}/{name}")
    run["player_stats"].where(done | (F.col("game_id") == 10)).write.parquet(f"{out}/player_stats")
    ingest.resume_ingest(_ranges(spark), _captures(spark), out)
    for name in ingest.OUTPUT_TABLES:
        full = sorted(tuple(r) for r in run[name].collect())
        assert _table_bag(spark, out, name) == full, name
    # A second resume changes nothing.
    ingest.resume_ingest(_ranges(spark), _captures(spark), out)
    for name in ingest.OUTPUT_TABLES:
        assert _table_bag(spark, out, name) == sorted(tuple(r) for r in run[name].collect()), name


def test_upsert_replaces_recrawled_games_and_is_idempotent(spark, run):
    from tests import league

    stored_games = league.games(spark).unionByName(league.games(spark).where("game_id = 1"))
    stored = {"games": stored_games, "player_stats": league.lines(spark), "team_stats": league.team_totals(spark)}
    crawl_tables = {n: run[n] for n in ("games", "player_stats", "team_stats")}
    once = ingest.upsert_games(stored, crawl_tables)
    twice = ingest.upsert_games(once, crawl_tables)
    for name in once:
        assert sorted(map(tuple, once[name].collect()), key=str) == sorted(map(tuple, twice[name].collect()), key=str)
    games = once["games"]
    assert games.where("game_id = 1").count() == 1
    assert games.where("game_id = 1").first()["home_team"] == "ALPHA"
    assert games.where("game_id = 4").count() == 1
    assert once["player_stats"].where("game_id = 1").count() == 1


def test_resume_completes_a_swap_stopped_between_renames(spark, run, tmp_path):
    from courtside.workspace import rename_path

    out = str(tmp_path / "swapped")
    for name in ingest.OUTPUT_TABLES:
        run[name].write.parquet(f"{out}/{name}")
    # A stop after the old folder was moved aside leaves only the staged copy.
    rename_path(spark, f"{out}/player_stats", f"{out}/player_stats{ingest.STAGED_SUFFIX}")
    ingest.resume_ingest(_ranges(spark), _captures(spark), out)
    for name in ingest.OUTPUT_TABLES:
        assert _table_bag(spark, out, name) == sorted(tuple(r) for r in run[name].collect()), name


def test_merge_into_exports_in_place_twice(spark, run, tmp_path):
    from tests import league

    crawl_dir = str(tmp_path / "crawl")
    for name in ingest.OUTPUT_TABLES:
        run[name].write.parquet(f"{crawl_dir}/{name}")
    exports = str(tmp_path / "exports")
    league.games(spark).unionByName(league.games(spark).where("game_id = 1")).write.parquet(f"{exports}/games")
    league.lines(spark).write.parquet(f"{exports}/player_stats")
    league.team_totals(spark).write.parquet(f"{exports}/team_stats")
    ingest.merge_into_exports(spark, crawl_dir, exports)
    once = {n: sorted(map(tuple, spark.read.parquet(f"{exports}/{n}").collect()), key=str) for n in ingest.EXPORT_SCHEMAS}
    ingest.merge_into_exports(spark, crawl_dir, exports)
    twice = {n: sorted(map(tuple, spark.read.parquet(f"{exports}/{n}").collect()), key=str) for n in ingest.EXPORT_SCHEMAS}
    assert once == twice
    games = spark.read.parquet(f"{exports}/games")
    assert games.where("game_id = 1").count() == 1 and games.where("game_id = 4").count() == 1


def test_crawl_coverage_counts_each_range(spark, run):
    rows = {r["range_id"]: tuple(r)[1:] for r in crawl.crawl_coverage(_ranges(spark), run["outcomes"]).collect()}
    classes = {gid: v[2] for gid, v in fx.VARIANTS.items()}

    def expected(lo, hi):
        ids = range(lo, hi)
        count = lambda c: sum(1 for g in ids if classes[g] == c)
        return (len(ids), count(None), count("http"), count("parse"), count("unexpected"))

    assert rows == {1: expected(1, 20), 2: expected(15, 26), 3: (0, 0, 0, 0, 0)}
    for listed, games, http, parse, unexpected in rows.values():
        assert listed == games + http + parse + unexpected


def test_competition_coverage_sums_its_ranges(spark, run):
    competitions = spark.createDataFrame(
        [(1, "LMA", "Liga A", "M", "senior", BASE), (2, "LMB", "Liga B", "F", "senior", None)],
        "competition_id long, code string, name string, gender string, category string, url_base string",
    )
    coverage = crawl.crawl_coverage(_ranges(spark), run["outcomes"])
    per_range = [tuple(r)[1:] for r in coverage.collect()]
    totals = tuple(sum(v[i] for v in per_range) for i in range(5))
    got = {r["competition_id"]: tuple(r)[3:] for r in crawl.competition_coverage(competitions, _ranges(spark), coverage).collect()}
    assert got == {1: (3,) + totals, 2: (0, 0, 0, 0, 0, 0)}


def test_a_run_stopped_after_any_table_resumes_to_the_full_result(spark, sf0001, tmp_path):
    from courtside.plans import ingest
    from courtside.sources.tables import crawl_ranges, page_captures

    ranges, captures = crawl_ranges(spark, sf0001), page_captures(spark, sf0001)
    tables = ingest.build_outputs(ingest.game_frontier(ranges), captures)
    full = {n: sorted(map(str, df.collect())) for n, df in tables.items()}
    # Stopped right after the child tables, and before the rejects.
    for written in (2, 4):
        out = str(tmp_path / f"stopped-{written}")
        for name in ingest.WRITE_ORDER[:written]:
            tables[name].write.parquet(ingest.output_path(out, name))
        ingest.resume_ingest(ranges, captures, out)
        for name, rows in full.items():
            assert sorted(map(str, ingest.read_output(spark, out, name).collect())) == rows, (written, name)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_ids_with_one_url_each_get_its_page(spark, broadcast_rows):
    # Game 12 of the first range and game 2 of the second have the same address.
    ranges = spark.createDataFrame(
        [(1, 1, "2025-2026", BASE, 12, 14, None), (2, 1, "2025-2026", f"{BASE}1", 2, 3, None)], CRAWL_RANGE_SCHEMA
    )
    captures = spark.createDataFrame(
        [(7, f"{BASE}12", 200, T0, fx.page()), (8, f"{BASE}13", 200, T0, None), (9, f"{BASE}99", 200, T0, fx.page())],
        CAPTURE_SCHEMA,
    )
    heads = crawl.frontier_heads(crawl.game_frontier(ranges), captures)
    tables = ingest.outputs_from(heads, ingest.parse_chosen(heads, captures, broadcast_rows))
    assert sorted(r.game_id for r in tables["games"].collect()) == [2, 12]
    lines = {r["game_id"]: r["count"] for r in tables["player_stats"].groupBy("game_id").count().collect()}
    assert lines[2] == lines[12] > 0 and set(lines) == {2, 12}
    outcomes = sorted((r.game_id, r.outcome, r.player_lines) for r in tables["outcomes"].collect())
    assert outcomes == [(2, "game", lines[2]), (12, "game", lines[12]), (13, "reject", 0)]
