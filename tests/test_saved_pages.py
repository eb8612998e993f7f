import os

import pytest

from courtside.operators import crawl
from courtside.plans import ingest
from courtside.plans.saved_pages import PageFolder, ingest_saved_pages
from courtside.schema import CAPTURE_SCHEMA
from tests import pages_fixture as fx

PAGES = {n: html.replace("BETA", "ÑANDÚ €") for n, (html, status, _) in fx.VARIANTS.items() if status == 200}


def save(folder, pages, charset):
    os.makedirs(folder)
    for number, html in pages.items():
        # Newlines are kept as they are.
        with open(f"{folder}/{number}.html", "wb") as out:
            out.write(html.encode(charset, "xmlcharrefreplace"))


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    """The crawl job's tables for the same pages as stored captures."""
    out = str(tmp_path_factory.mktemp("crawl") / "out")
    captures = spark.createDataFrame(
        [(n, f"https://a.test/{n}", 200, None, html) for n, html in PAGES.items()], CAPTURE_SCHEMA
    )
    ranges = spark.createDataFrame(
        [(1, 1, "s", "https://a.test/", 1, 26, None)],
        "range_id long, competition_id long, season string, url_base string, first_id long, end_id long, end_id_real long",
    )
    known = crawl.game_frontier(ranges).where(listed(PAGES))
    tables = ingest.build_outputs(known, captures)
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}


def listed(pages):
    return f"game_id IN ({', '.join(map(str, pages))})"


@pytest.mark.parametrize("charset", ["UTF-8", "windows-1252", "utf-16"])
def test_files_give_the_tables_of_the_stored_pages(spark, scratch, expected, charset):
    save(f"{scratch}/pages", PAGES, charset)
    with open(f"{scratch}/pages/index.html", "w") as out:
        out.write("not a game")
    rows = ingest_saved_pages(
        spark, [PageFolder(f"{scratch}/pages", "https://a.test/", charset)], f"{scratch}/out"
    ).collect()
    for name in ("games", "player_stats", "team_stats"):
        stored = spark.read.parquet(f"{scratch}/out/{name}")
        assert sorted(map(tuple, stored.collect()), key=str) == expected[name]
    rejects = {r.game_id: r for r in spark.read.parquet(f"{scratch}/out/rejects").collect()}
    outcomes = {r[0]: r for r in expected["outcomes"]}
    assert len(rows) == len(PAGES) and all(r.detail for r in rejects.values())
    for r in rows:
        _, outcome, error, _, lines, totals = outcomes[r.game_id]
        assert r.url == f"https://a.test/{r.game_id}" and (r.game_id in rejects) == (r.outcome == "parse")
        assert (r.outcome, r.player_lines, r.team_lines) == (error or outcome, lines, totals)
        assert (r.away_team == "ÑANDÚ €") == (r.outcome == "game")


def test_folders_with_their_own_prefix_and_charset(spark, scratch):
    save(f"{scratch}/a", {7: PAGES[1], 8: ""}, "UTF-8")
    save(f"{scratch}/b", {7: PAGES[1]}, "windows-1252")
    folders = [PageFolder(f"{scratch}/a", "https://a.test/"), PageFolder(f"{scratch}/b", "https://b.test/?id=", "cp1252")]
    rows = ingest_saved_pages(spark, folders, f"{scratch}/out").collect()
    assert {(r.url, r.outcome, r.away_team) for r in rows} == {
        ("https://a.test/7", "game", "ÑANDÚ €"), ("https://a.test/8", "parse", None), ("https://b.test/?id=7", "game", "ÑANDÚ €"),
    }
    assert spark.read.parquet(f"{scratch}/out/games").count() == 2
    with pytest.raises(LookupError):
        ingest_saved_pages(spark, [PageFolder(f"{scratch}/a", "", "no-such-set")], f"{scratch}/other")
