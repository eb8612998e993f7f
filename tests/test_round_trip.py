"""Round trip: stored box-score rows rendered as match pages and extracted again."""

import datetime
import html

import duckdb
import pytest

from courtside.schema import CAPTURE_SCHEMA, PLAYER_COLUMNS, TEAM_COLUMNS
from tests.helpers import as_bag

BASE = "https://example.test/partido/"
SHOTS = [("fg2_made", "fg2_att", "fg2_pct"), ("fg3_made", "fg3_att", "fg3_pct"),
         ("fg_made", "fg_att", "fg_pct"), ("ft_made", "ft_att", "ft_pct")]
PLAYER_STATS = [c[0] for c in PLAYER_COLUMNS[6:]]
TEAM_STATS = [c[0] for c in TEAM_COLUMNS[3:]]


def _cells(row: dict, with_player: bool) -> list:
    """The 22 td texts of a stats row, in the site's column order."""
    shot_cols = {c for triple in SHOTS for c in triple}
    cells = [row["starter"] or "", row["jersey"] or "", row["player"] or ""] if with_player else ["", "", ""]
    cells.append(row["minutes"])
    cells.append(str(row["points"]))
    for made, att, pct in SHOTS:
        cells.append(f"{row[made]}/{row[att]} {row[pct]}%")
    for name in (PLAYER_STATS if with_player else TEAM_STATS):
        if name not in shot_cols and name not in ("points", "plus_minus"):
            cells.append(str(row[name]))
    cells.append(str(row["plus_minus"]) if with_player else "")
    return cells


def _render(game: dict, home_lines, away_lines, home_total, away_total) -> str:
    esc = html.escape
    def table(lines, total):
        rows = "".join("<tr>" + "".join(f"<td>{esc(c)}</td>" for c in _cells(r, True)) + "</tr>" for r in lines)
        tot = "<tr>" + "".join(f"<td>{esc(c)}</td>" for c in _cells(total, False)) + "</tr>"
        return f'<div class="responsive-scroll"><table><tr><th>a</th></tr><tr><th>b</th></tr>{rows}{tot}</table></div>'
    spans = "".join(f"<span>{v}</span>" for v in game["home_periods"].split(",") + game["away_periods"].split(","))
    refs = "".join(f'<span class="txt referee">{esc(game[f"referee_{i}"])}</span>' for i in (1, 2, 3))
    return (
        f'<html><body><div class="columna equipo local"><span class="nombre">{esc(game["home_team"])}</span>'
        f'<span class="resultado">{game["home_score"]}</span></div>'
        f'<div class="columna equipo visitante"><span class="nombre">{esc(game["away_team"])}</span>'
        f'<span class="resultado">{game["away_score"]}</span></div>'
        f'<div class="fila parciales">{spans}</div><div class="fecha"><span class="txt">{esc(game["played_at"])}</span></div>'
        f'<div class="arbitros">{refs}</div><div class="pista"><span class="txt pabellon">{esc(game["venue"])}</span>'
        f'<span class="txt direccion">{esc(game["address"])}</span></div>'
        + table(home_lines, home_total) + table(away_lines, away_total) + "</body></html>"
    )


def _stored_games(folder, limit_games=40):
    """Complete games of the exports: one distinct row, two totals rows, full lines."""
    con = duckdb.connect()

    def q(sql):
        cursor = con.execute(sql)
        names = [d[0] for d in cursor.description]
        return [dict(zip(names, r)) for r in cursor.fetchall()]

    games = q(f"""
      WITH g AS (SELECT DISTINCT * FROM '{folder}/game_log.parquet'),
      one AS (SELECT game_id FROM g GROUP BY game_id HAVING count(*) = 1)
      SELECT g.* FROM g JOIN one USING (game_id)
      WHERE COLUMNS(*) IS NOT NULL AND home_team <> away_team ORDER BY game_id""")
    totals_by_game, lines_by_game = {}, {}
    for t in q(f"SELECT DISTINCT * FROM '{folder}/team_box.parquet'"):
        totals_by_game.setdefault(t["game_id"], []).append(t)
    for r in q(f"SELECT DISTINCT * FROM '{folder}/player_box.parquet'"):
        lines_by_game.setdefault(r["game_id"], []).append(r)
    picked = []
    for game in games:
        gid = game["game_id"]
        totals = totals_by_game.get(gid, [])
        lines = lines_by_game.get(gid, [])
        by_team = {t["team"]: t for t in totals}
        if len(totals) != 2 or set(by_team) != {game["home_team"], game["away_team"]}:
            continue
        if any(any(v is None for k, v in t.items()) for t in totals):
            continue
        if not lines or any(any(v is None for k, v in r.items() if k != "starter") or "/" in r["player"] for r in lines):
            continue
        if any(r["team"] not in by_team for r in lines):
            continue
        picked.append((game, lines, by_team))
        if len(picked) == limit_games:
            break
    return picked


def test_rendered_exports_extract_to_the_same_rows(spark, sf001, scratch):
    from courtside.plans import pages as page_jobs

    picked = _stored_games(sf001)
    assert len(picked) >= 10
    t0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    captures, want_games, want_lines, want_totals = [], [], [], []
    for n, (game, lines, totals) in enumerate(picked):
        home = [r for r in lines if r["team"] == game["home_team"]]
        away = [r for r in lines if r["team"] == game["away_team"]]
        page = _render(game, home, away, totals[game["home_team"]], totals[game["away_team"]])
        captures.append((n, f"{BASE}{game['game_id']}", 200, t0, page))
        want_games.append((n,) + tuple(game.values()))
        for r in home + away:
            row = dict(r, player=r["player"].replace("´", "'"))
            want_lines.append((n,) + tuple(row[c[0]] for c in PLAYER_COLUMNS))
        for team in (game["home_team"], game["away_team"]):
            want_totals.append((n,) + tuple(totals[team][c[0]] for c in TEAM_COLUMNS))
    spark.createDataFrame(captures, CAPTURE_SCHEMA).write.parquet(f"{scratch}/page_captures.parquet")
    assert as_bag(page_jobs.extract_games(spark, scratch).collect()) == as_bag(want_games)
    assert as_bag(page_jobs.extract_player_stats(spark, scratch).collect()) == as_bag(want_lines)
    assert as_bag(page_jobs.extract_team_stats(spark, scratch).collect()) == as_bag(want_totals)
