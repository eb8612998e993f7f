import os

from courtside.operators import crawl
from courtside.schema import CAPTURE_SCHEMA
from courtside.sources import page_files
from courtside.sources.page_files import list_page_files, read_page_files
from tests import pages_fixture as fx


def test_saved_pages_parse_like_stored_captures(spark, scratch):
    html = fx.page().replace("ALPHA", "ÑANDÚ")
    os.makedirs(f"{scratch}/pages/2024")
    for name, charset in (("7", "ISO-8859-1"), ("2024/8", "ISO-8859-1")):
        with open(f"{scratch}/pages/{name}.html", "w", encoding=charset) as out:
            out.write(html)
    with open(f"{scratch}/pages/notes.txt", "w", encoding="utf-8") as out:
        out.write("not a page")
    captures = read_page_files(spark, f"{scratch}/pages", "https://example.test/game/", "ISO-8859-1")
    assert [(f.name, f.dataType) for f in captures.schema] == [(f.name, f.dataType) for f in CAPTURE_SCHEMA]
    rows = captures.collect()
    assert {r["url"] for r in rows} == {"https://example.test/game/7", "https://example.test/game/8"}
    assert len({r["capture_id"] for r in rows}) == 2 and all(r["html"] == html for r in rows)
    fields = crawl.parse_captures(captures, only_ok=True).collect()
    assert [f["home_name"].strip() for f in fields] == ["ÑANDÚ"] * 2


def test_broken_utf8_does_not_lose_the_page(spark, scratch):
    # A byte that no UTF-8 text has, put in for the test.
    with open(f"{scratch}/9.html", "wb") as out:
        out.write(b"<p>caf\xe9</p>")
    assert read_page_files(spark, f"{scratch}/9.html").first()["html"] == "<p>caf�</p>"


def test_many_small_files_share_a_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(page_files, "FILES_PER_TASK", 40)
    parallel = spark.sparkContext.defaultParallelism
    for number in range(80 * parallel):
        with open(f"{scratch}/{number}.html", "w") as out:
            out.write("" if number == 5 else f"page {number}")
    files = list_page_files(spark, scratch, "https://a.test/")
    # Besides the pages, the empty file's name comes from a join of its own.
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert files.where("octet_length(content) > 0").rdd.getNumPartitions() <= 2 * parallel + shuffled
    assert {(r.url, r.game_id, bytes(r.content)) for r in files.collect()} == {
        (f"https://a.test/{n}", n, b"" if n == 5 else f"page {n}".encode()) for n in range(80 * parallel)
    }
