from collections import Counter

import pytest

from courtside.operators.changes import apply_changes, row_changes
from courtside.plans import changes, ingest
from courtside.sources.tables import crawl_ranges, exported_tables, page_captures

TABLE = "game_id long, player string, points int"


def bag(df, columns=None):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_rows_pair_off_one_to_one(spark):
    old = spark.createDataFrame([(1, "a", 5)] * 3 + [(1, None, None)] * 2 + [(2, "b", 1), (3, "c", 0)], TABLE)
    new = spark.createDataFrame([(1, "a", 5), (1, None, None), (1, None, None), (2, "b", 2), (4, "d", 9), (4, "d", 9)], TABLE)
    found = row_changes(old, new)
    assert bag(found) == {
        ("removed", 1, "a", 5): 2, ("removed", 2, "b", 1): 1, ("removed", 3, "c", 0): 1,
        ("added", 2, "b", 2): 1, ("added", 4, "d", 9): 2,
    }
    assert bag(apply_changes(old, found)) == bag(new)
    assert row_changes(new, new).count() == 0 and row_changes(old.limit(0), old.limit(0)).count() == 0


@pytest.fixture(scope="module")
def crawled(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run") / "crawl")
    ingest.run_ingest(crawl_ranges(spark, odd), page_captures(spark, odd), out)
    return {table: ingest.read_output(spark, out, table) for table in ingest.EXPORT_SCHEMAS}


def test_feed_leads_to_the_merged_tables(spark, odd, crawled, scratch):
    stored = exported_tables(spark, odd)
    summary = changes.write_change_feed(stored, crawled, f"{scratch}/first").collect()
    accepted = {r.game_id for r in crawled["games"].collect()}
    assert len(summary) == len(accepted) and {r.game_id for r in summary} == accepted
    assert any(r.known for r in summary) and not all(r.known for r in summary)

    for table, label in changes.COUNTED_AS.items():
        columns = stored[table].columns
        old = Counter(r for r in stored[table].collect() if r.game_id in accepted)
        new = Counter(crawled[table].select(*columns).collect())
        for change, rows in (("removed", old - new), ("added", new - old)):
            per_game = Counter()
            for row, n in rows.items():
                per_game[row.game_id] += n
            assert {r.game_id: r[f"{label}_{change}"] for r in summary} == {g: per_game[g] for g in accepted}

    merged = ingest.upsert_games(stored, crawled)
    applied = changes.apply_change_feed(spark, stored, f"{scratch}/first")
    for table in merged:
        assert bag(applied[table]) == bag(merged[table], applied[table].columns)
    again = changes.write_change_feed(applied, crawled, f"{scratch}/second").collect()
    assert all(r.known and not any(r[2:]) for r in again)
    assert all(changes.read_feed(spark, f"{scratch}/second", t).count() == 0 for t in merged)
