import time
import duckdb
import pytest

from courtside.functions import html
from courtside.functions.html import page_fields
from tests.html_plain import plain_fields
from tests import pages_fixture as fx


def test_golden_page_fields():
    f = page_fields(fx.page())
    assert (f["home_name"], f["home_score"], f["away_name"], f["away_score"]) == ("ALPHA", "80", "BETA", "70")
    assert f["spans"] == ["20", "18", "22", "20", "15", "20", "17", "18"]
    assert f["referees"] == ["R1", "R2", "R3"]
    assert (f["venue"], f["address"]) == ('Pabellón "Norte"', "Calle 1, Ciudad")
    home, away = f["tables"]
    assert home["has_table"] and len(home["rows"]) == 4 and home["rows"][:2] == [[], []]
    assert home["rows"][2][2] == "D´ARCO, A." and home["rows"][2][5] == "5/8 62,5%"
    assert len(away["rows"]) == 3


def test_header_text_strips_each_text_node_and_joins():
    html = '<div class="pista"><span class="txt pabellon">A <b> B </b>\n</span><span class="txt direccion"></span></div>'
    f = page_fields(html)
    assert f["venue"] == "AB" and f["address"] == ""


def test_cell_text_keeps_inner_spaces():
    html = '<div class="responsive-scroll"><table><tr><td> A <b>B</b> </td></tr></table></div>'
    assert page_fields(html)["tables"][0]["rows"] == [[" A B "]]


def test_class_matching_rules():
    html = ('<div class="x columna equipo local"><span class="nombre">no</span></div>'
            '<div class="columna equipo local"><span class="big nombre">yes</span></div>')
    assert page_fields(html)["home_name"] == "yes"


def test_unclosed_elements_end_at_end_of_input():
    html = '<div class="fila parciales"><span>1<span>2'
    assert page_fields(html)["spans"] == ["12", "2"]


def test_missing_and_empty_elements():
    f = page_fields("<html><body><p>nothing</p></body></html>")
    assert f["home_name"] is None and f["spans"] is None and f["referees"] is None and f["tables"] == []


@pytest.mark.parametrize("html", [v[0] for v in fx.VARIANTS.values() if v[0]])
def test_variants_match_the_plain_reader(html):
    assert page_fields(html) == plain_fields(html)


def test_stored_pages_match_the_plain_reader(odd):
    rows = duckdb.connect().execute(
        f"SELECT html FROM '{odd}/page_captures.parquet' WHERE html IS NOT NULL"
    ).fetchall()
    assert rows
    for (html,) in rows:
        assert page_fields(html) == plain_fields(html)


def header_page(before: str) -> str:
    """A made-up page whose header follows ``before``."""
    return (
        f'{before}<div data-x="a class=b" class="columna equipo local">'
        '<a class="nombre">Home</a></div>'
    )


def test_quotes_count_only_around_attribute_values():
    for before in ("<a title=O'Neil>x</a>", '<a ">x</a>', "<p =''>", "<b class = 'z' it's>y</b>"):
        assert page_fields(header_page(before))["home_name"] == "Home", before


def test_nesting_depth_and_broken_tags_do_not_matter():
    deep = "<table><tr>" + "<td>x" * 5000
    fields = page_fields(f'<div class="responsive-scroll">{deep}')
    assert len(fields["tables"][0]["rows"][0]) == 5000
    for piece in ('<a "', "<a x='", "<!--", "<!", "<a =\"<b '", "<script "):
        start = time.monotonic()
        page_fields(header_page("") + piece * (1_000_000 // len(piece)))
        assert time.monotonic() - start < 5, piece


def test_unmatched_tags_take_time_in_proportion_to_the_page():
    size = 1_000_000
    pieces = {
        "end tags without partner": "<b>" * (size // 7) + "</i>" * (size // 7),
        "end tags of an outer element": "<p>" + "<b></p>" * (size // 7),
        "lone brackets": "<" * size,
        "lone brackets in text": "a< " * (size // 3),
        "open containers": '<div class="responsive-scroll">' * (size // 31),
    }
    for name, piece in pieces.items():
        start = time.monotonic()
        assert page_fields(header_page("") + piece)["home_name"] == "Home", name
        assert time.monotonic() - start < 5, name


def test_cells_that_hold_each_other_are_read_or_given_up_quickly():
    row = "<tr>" + "<td>12" * 22
    table = '<div class="responsive-scroll"><table>'
    assert page_fields(table + row * 12) == plain_fields(table + row * 12)
    start = time.monotonic()
    for piece in (row, "<tr><td>", "<td>x"):
        with pytest.raises(ValueError, match="without end tags"):
            page_fields(table + "<tr>" + piece * (1_000_000 // len(piece)))
    rows = page_fields(table + "<tr>" * 250_000 + "<td>x")["tables"][0]["rows"]
    assert len(rows) == 250_000 and rows[-1] == ["x"]
    assert time.monotonic() - start < 10


def test_a_run_of_plain_cells_is_one_token():
    cells = ["a &amp; b", "", " c ", *map(str, range(500))]
    run = "".join(f"<td>{cell}</td>" for cell in cells)
    assert len(html._TOKEN.findall(run)) == 1
    page = f'<div class="responsive-scroll"><table><tr>{run}<td><a>d</a>e</td><td>f</td></tr></table></div>'
    (table,) = html.page_fields(page)["tables"]
    assert table["rows"] == [["a & b", *cells[1:], "de", "f"]]
