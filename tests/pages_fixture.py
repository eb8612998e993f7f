"""A small match page meeting every selector, and one-change variants of it.

Teams, players, referees and numbers are made up for the tests. The totals
rows deliberately differ from the sum of the player rows, and the away
table has no player rows.
"""

from __future__ import annotations

HEADER = """<html><body>
<div class="columna equipo local"><span class="nombre"> ALPHA </span><span class="resultado">80</span></div>
<div class="columna equipo visitante"><span class="nombre">BETA</span><span class="resultado">70</span></div>
<div class="fila parciales">{spans}</div>
<div class="fecha"><span class="txt">06/10/2023 - 20:45</span></div>
<div class="arbitros">{referees}</div>
{pista}
"""
SPANS = "".join(f"<span>{v}</span>" for v in [20, 18, 22, 20, 15, 20, 17, 18])
REFEREES = "".join(f'<span class="txt referee">{r}</span>' for r in ["R1", "R2", "R3"])
PISTA = ('<div class="pista"><span class="txt pabellon">Pabell&oacute;n "Norte"</span>'
         '<span class="txt direccion">Calle 1, Ciudad</span></div>')

PLAYER_CELLS = ["*", "00", "<a>D&acute;ARCO, A.</a>", "31:02", "20", "5/8 <span>62,5%</span>",
                "2/5 40,0%", "7/13 53,8%", "4/4 100,0%", "2", "4", "6", "3", "1", "2", "0", "0",
                "1", "3", "4", "23", "+10"]
HOME_TOTALS = ["", "", "", "200:00", "80", "20/40 50,0%", "10/25 40,0%", "30/65 46,2%",
               "10/16 62,5%", "10", "25", "35", "18", "7", "12", "3", "2", "2", "20", "24", "92", ""]
AWAY_TOTALS = ["", "", "", "200:00", "70", "20/40 50,0%", "6/24 25,0%", "26/64 40,6%",
               "12/15 80,0%", "8", "22", "30", "14", "6", "13", "2", "3", "0", "24", "20", "61", ""]


def row(cells) -> str:
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def table(*rows: str) -> str:
    head = "<tr><th>groups</th></tr><tr><th>labels</th></tr>"
    return f'<div class="responsive-scroll"><table>{head}{"".join(rows)}</table></div>'


def page(spans=SPANS, referees=REFEREES, pista=PISTA, tables=None, player=None) -> str:
    if tables is None:
        tables = [table(row(player or PLAYER_CELLS), row(HOME_TOTALS)), table(row(AWAY_TOTALS))]
    return HEADER.format(spans=spans, referees=referees, pista=pista) + "".join(tables) + "</body></html>"


def with_cell(position: int, value: str) -> str:
    cells = list(PLAYER_CELLS)
    cells[position] = value
    return page(player=cells)


EXPECTED_GAME = (1, "ALPHA", 80, "BETA", 70, "20,18,22,20", "15,20,17,18", "06/10/2023 - 20:45",
                 "R1", "R2", "R3", 'Pabellón "Norte"', "Calle 1, Ciudad")
EXPECTED_PLAYER = (1, "ALPHA", "*", "00", "D'ARCO, A.", "31:02", 20, 5, 8, "62,5", 2, 5, "40,0", 7, 13,
                   "53,8", 4, 4, "100,0", 2, 4, 6, 3, 1, 2, 0, 0, 1, 3, 4, 23, 10)
EXPECTED_TEAMS = [
    (1, "ALPHA", "200:00", 80, 20, 40, "50,0", 10, 25, "40,0", 30, 65, "46,2", 10, 16, "62,5", 10, 25,
     35, 18, 7, 12, 3, 2, 2, 20, 24, 92),
    (1, "BETA", "200:00", 70, 20, 40, "50,0", 6, 24, "25,0", 26, 64, "40,6", 12, 15, "80,0", 8, 22, 30,
     14, 6, 13, 2, 3, 0, 24, 20, 61),
]

# game id -> (variant page or None for no capture, status, expected error class)
VARIANTS = {
    1: (page(), 200, None),
    2: (with_cell(5, "0/0 0%"), 200, None),
    3: (with_cell(5, "3/7 42,9"), 200, None),
    4: (with_cell(5, "3/7"), 200, "parse"),
    5: (with_cell(5, "3/7  42,9%"), 200, "parse"),
    6: (with_cell(5, "3/7\n42,9%"), 200, "parse"),
    7: (with_cell(5, "1/2/3 50%"), 200, "parse"),
    8: (with_cell(2, "A/B C"), 200, "parse"),
    9: (page(tables=[table("<tr></tr>", row(HOME_TOTALS)), table(row(AWAY_TOTALS))]), 200, "parse"),
    10: (page(tables=[table(row(PLAYER_CELLS), row(HOME_TOTALS[:2] + ["x/y"] + HOME_TOTALS[3:])),
                      table(row(AWAY_TOTALS))]), 200, None),
    11: (with_cell(2, "\n\t\xa0PADDED, P.\xa0 "), 200, None),
    12: (page(referees="".join(f'<span class="txt referee">{r}</span>' for r in ["R1", "R2"])), 200, "parse"),
    13: (page(referees="".join(f'<span class="txt referee">{r}</span>' for r in ["R1", "", "R3"])), 200, None),
    14: (page(spans="".join(f"<span>{v}</span>" for v in range(7))), 200, "parse"),
    15: (page(spans="".join(f"<span>{v}</span>" for v in range(10))), 200, None),
    16: (page(pista=""), 200, "parse"),
    17: (page(tables=[]), 200, None),
    18: (page(tables=['<div class="responsive-scroll"><p>no table</p></div>']), 200, "parse"),
    19: (page(tables=['<div class="responsive-scroll"><table></table></div>']), 200, "parse"),
    20: (page(tables=[table(row(PLAYER_CELLS), row(HOME_TOTALS)), table(row(AWAY_TOTALS)),
                      table(row(PLAYER_CELLS), row(AWAY_TOTALS))]), 200, None),
    21: ("<html>not found</html>", 404, "http"),
    22: ("", 500, "http"),
    23: (None, None, "unexpected"),
    24: ("", 200, "parse"),
    25: (page().replace("ALPHA", "AL´PHA"), 200, None),
}
