"""Page queries on the odd rows against a brute-force computation in Python.

The expected rows are derived from the plain reader (tests/html_plain.py)
with ordinary Python string operations, page by page.
"""

import duckdb
import pytest
from pyspark.sql import functions as F

from courtside.operators import crawl, pages
from courtside.sources.tables import page_captures
from tests.helpers import as_bag
from tests.html_plain import plain_fields
from tests.test_properties import python_expand, python_split_shots


@pytest.fixture(scope="module")
def stored(odd):
    rows = duckdb.connect().execute(
        f"SELECT capture_id, html FROM '{odd}/page_captures.parquet' WHERE html IS NOT NULL"
    ).fetchall()
    return {cid: plain_fields(html) for cid, html in rows}


@pytest.fixture(scope="module")
def fields(spark, odd):
    from courtside.workspace import cut_lineage

    return cut_lineage(crawl.parse_captures(page_captures(spark, odd)))


def _tables(stored):
    for cid, f in stored.items():
        for pos, t in enumerate(f["tables"]):
            if t["has_table"]:
                yield cid, pos, t["rows"], f


def test_table_rows(fields, stored):
    want = [(cid, pos, i, [c.strip() for c in r]) for cid, pos, rows, _ in _tables(stored) for i, r in enumerate(rows)]
    assert as_bag(pages.table_rows(fields).collect()) == as_bag(want)


def test_player_rows_and_expansion(fields, stored):
    want_rows, want_values = [], []
    for cid, pos, rows, _ in _tables(stored):
        for i, r in enumerate(rows):
            cells = [c.strip() for c in r]
            want_values.append((cid, pos, i, python_expand(cells)))
            if 2 <= i < len(rows) - 1:
                want_rows.append((cid, pos, i, cells))
    assert as_bag(pages.player_rows(fields).collect()) == as_bag(want_rows)
    assert as_bag(pages.expanded_rows(pages.table_rows(fields)).collect()) == as_bag(want_values)


def test_totals_cells_and_team_attribution(fields, stored):
    want_totals, want_teams = [], []
    for cid, pos, rows, f in _tables(stored):
        if rows:
            last = [c.strip() for c in rows[-1]]
            want_totals.append((cid, pos, [c for k, c in enumerate(last) if k not in (0, 1, 2, 21)]))
            want_teams.append((cid, pos, f["home_name"] if pos == 0 else f["away_name"]))
    assert as_bag(pages.totals_cells(pages.totals_rows(fields)).collect()) == as_bag(want_totals)
    assert as_bag(pages.team_attribution(fields).collect()) == as_bag(want_teams)


def test_shot_cells(fields, stored):
    want = []
    for cid, pos, rows, _ in _tables(stored):
        for i, r in enumerate(rows):
            for k, c in enumerate(r):
                text = c.strip()
                if "/" in text:
                    want.append((cid, pos, i, k) + python_split_shots(text))
    assert as_bag(pages.shot_cells(pages.stripped_cells(fields)).collect()) == as_bag(want)


def test_period_scores_and_referee_slots(fields, stored):
    want_periods, want_refs = [], []
    for cid, f in stored.items():
        spans = f["spans"]
        if spans:
            ok = len(spans) >= 8
            want_periods.append((cid, ",".join(spans[:4]) if ok else None, ",".join(spans[4:8]) if ok else None))
        refs = f["referees"]
        if refs is not None:
            slots = [(r or None) for r in refs] if len(refs) == 3 else [None, None, None]
            want_refs.append((cid, len(refs), *slots))
    assert as_bag(pages.period_scores(fields).collect()) == as_bag(want_periods)
    assert as_bag(pages.referee_slots(fields).collect()) == as_bag(want_refs)


def _int(text):
    import re

    return int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**31 else None


def _expected_extractions(odd):
    import re

    from courtside.schema import PLAYER_VALUE_COLUMNS, TEAM_VALUE_COLUMNS
    from pyspark.sql import types as T

    rows = duckdb.connect().execute(
        f"SELECT capture_id, url, html FROM '{odd}/page_captures.parquet' WHERE status = 200 AND html IS NOT NULL"
    ).fetchall()
    games, lines, totals = [], [], []

    def bind(values, columns):
        return tuple(_int(v) if isinstance(t, T.IntegerType) else (v or None) for v, (_n, t, _h) in zip(values, columns))

    for cid, url, html in rows:
        f = plain_fields(html)
        m = re.search(r"([0-9]+)$", url)
        gid = int(m.group(1)) if m else None
        header = [f[k] for k in ("home_name", "home_score", "away_name", "away_score", "played_at", "venue", "address")]
        spans, refs = f["spans"], f["referees"]
        if any(h is None for h in header) or spans is None or len(spans) < 8 or refs is None or len(refs) != 3:
            continue
        games.append((cid, gid, f["home_name"], _int(f["home_score"]), f["away_name"], _int(f["away_score"]),
                      ",".join(spans[:4]), ",".join(spans[4:8]), f["played_at"],
                      refs[0] or None, refs[1] or None, refs[2] or None, f["venue"], f["address"]))
        tables = f["tables"]
        if not all(t["has_table"] and t["rows"] for t in tables):
            continue
        page_lines, page_totals, ok_lines, ok_totals = [], [], True, True
        for pos, t in enumerate(tables):
            team = f["home_name"] if pos == 0 else f["away_name"]
            for r in t["rows"][2:-1]:
                values = python_expand([c.strip() for c in r])
                if values is None or len(values) != len(PLAYER_VALUE_COLUMNS):
                    ok_lines = False
                else:
                    page_lines.append((cid, gid, team) + bind(values, PLAYER_VALUE_COLUMNS))
            last = [c.strip() for c in t["rows"][-1]]
            values = python_expand([c for k, c in enumerate(last) if k not in (0, 1, 2, 21)])
            if values is None or len(values) != len(TEAM_VALUE_COLUMNS):
                ok_totals = False
            else:
                page_totals.append((cid, gid, team) + bind(values, TEAM_VALUE_COLUMNS))
        if ok_lines:
            lines += page_lines
            if ok_totals:
                totals += page_totals
    return games, lines, totals


def test_extractions_match_python(spark, odd):
    from courtside.plans import pages as page_jobs

    games, lines, totals = _expected_extractions(odd)
    assert as_bag(page_jobs.extract_games(spark, odd).collect()) == as_bag(games)
    assert as_bag(page_jobs.extract_player_stats(spark, odd).collect()) == as_bag(lines)
    assert as_bag(page_jobs.extract_team_stats(spark, odd).collect()) == as_bag(totals)


def test_filter_on_a_verdict_expands_cells_once(spark, sf0001):
    checked = pages.with_checks(crawl.parse_captures(page_captures(spark, sf0001), only_ok=True))

    def expansions(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("split(")

    assert expansions(checked.where("teams_ok")) == expansions(checked) > 0


def test_pages_are_spread_by_their_number(spark, sf0001, monkeypatch):
    monkeypatch.setattr(crawl, "PAGES_PER_TASK", 10)
    captures = page_captures(spark, sf0001).limit(25).coalesce(1)
    parsed = crawl.parse_captures(captures, min_partitions=1)
    assert parsed.rdd.getNumPartitions() == 3
    assert parsed.count() == captures.where("html IS NOT NULL").count()


def test_rows_of_one_group_are_spread_though_the_file_has_many_splits(spark, sf0001, scratch, monkeypatch):
    """A file's row group is read by one task, and its other splits are empty."""
    page_captures(spark, sf0001).coalesce(1).write.parquet(f"{scratch}/captures")
    stored = spark.read.parquet(f"{scratch}/captures")
    monkeypatch.setattr(crawl, "PAGES_PER_TASK", 10)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        assert stored.rdd.getNumPartitions() > 10
        parsed = crawl.parse_captures(stored, min_partitions=2)
        tasks = parsed.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) / 2
