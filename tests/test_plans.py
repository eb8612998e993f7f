"""Plan shapes: analytics stay on the JVM, efficiency needs no join, pages are parsed once."""
from courtside.plans import ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_parses_each_page_once(spark, sf0001, scratch):
    calls = []
    original = ingest.cut_lineage

    def counting(df):
        calls.append(_plan(df).count("MapInArrow"))
        return original(df)

    ingest.cut_lineage = counting
    try:
        from courtside.sources.tables import crawl_ranges, page_captures

        ingest.build_outputs(
            __import__("courtside.operators.crawl", fromlist=["game_frontier"]).game_frontier(crawl_ranges(spark, sf0001)),
            page_captures(spark, sf0001),
        )
    finally:
        ingest.cut_lineage = original
    # Exactly one materialised result holds the one parse stage; nothing
    # downstream parses again.
    assert sum(calls) == 1 and max(calls) == 1


def test_choosing_captures_never_reads_page_bodies(spark, sf0001):
    from courtside.operators import crawl
    from courtside.sources.tables import crawl_ranges, page_captures

    heads = crawl.frontier_heads(crawl.game_frontier(crawl_ranges(spark, sf0001)), page_captures(spark, sf0001))
    scans = [line for line in _plan(heads).splitlines() if "FileScan" in line and "page_captures" in line]
    assert scans and all("html" not in line for line in scans)


def test_status_filter_reaches_the_scan(spark, sf0001):
    from courtside.operators import crawl
    from courtside.sources.tables import page_captures

    plan = _plan(crawl.parse_captures(page_captures(spark, sf0001), only_ok=True))
    assert "EqualTo(status,200)" in plan and "IsNotNull(html)" in plan


def test_parsed_pages_take_part_in_no_join(spark, sf0001):
    from courtside.operators.crawl import game_frontier
    from courtside.sources.tables import crawl_ranges, page_captures

    tables = ingest.build_outputs(game_frontier(crawl_ranges(spark, sf0001)), page_captures(spark, sf0001))
    for name in ("games", "player_stats", "team_stats"):
        assert "Join" not in _plan(tables[name]), name
