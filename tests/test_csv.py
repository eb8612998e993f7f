from courtside.schema import PLAYER_SCHEMA, GAMES_SCHEMA
from courtside.sources.csv_files import read_box_score_csv, write_box_score_csv
from courtside.sources.tables import player_box, game_log
from tests.helpers import as_bag


def test_odd_text_survives_a_round_trip(spark, scratch):
    # Venue and address texts made up for the test: quotes, commas, line
    # breaks, accents, outer spaces, empty and null values.
    texts = ['Pabellón "Norte", 1', "line\nbreak", "  padded  ", "", None, "a,b,\"c\"", "ñandú ´"]
    rows = [(i, texts[i % len(texts)], None, texts[(i + 1) % len(texts)], 5, None, "1,2,3,4", None,
             None, "", "R3", texts[(i + 2) % len(texts)], texts[(i + 3) % len(texts)]) for i in range(14)]
    df = spark.createDataFrame(rows, GAMES_SCHEMA)
    write_box_score_csv(df, "games", f"{scratch}/games")
    back = read_box_score_csv(spark, "games", f"{scratch}/games")
    assert as_bag(df.collect()) == as_bag(back.collect())


def test_header_uses_the_project_labels(spark, scratch):
    df = spark.createDataFrame([(1, "T", "+", "00")], "game_id long, team string, starter string, jersey string")
    full = df.selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" if f.name not in df.columns else f"`{f.name}`" for f in PLAYER_SCHEMA.fields])
    write_box_score_csv(full, "player_stats", f"{scratch}/p")
    first = spark.read.text(f"{scratch}/p").first()[0]
    assert first.startswith("id_partido,equipo,titular,dorsal,nombre,minutos,puntos,T2 encestados,T2 totales,% T2")
    assert first.endswith("valoracion,+/-")


def test_headers_can_be_chosen(spark, sf0001, scratch):
    import pytest

    labels = {"game_id": "game", "venue": "hall"}
    source = game_log(spark, sf0001)
    write_box_score_csv(source, "games", f"{scratch}/g", headers=labels)
    assert spark.read.text(f"{scratch}/g").first()[0].startswith("game,")
    back = read_box_score_csv(spark, "games", f"{scratch}/g", headers=labels)
    assert as_bag(source.collect()) == as_bag(back.collect())
    with pytest.raises(ValueError):
        write_box_score_csv(source, "games", f"{scratch}/h", headers={"no_such": "x"})


def test_signed_and_bad_integers(spark, scratch):
    from courtside.schema import PLAYER_COLUMNS

    path = f"{scratch}/p.csv"
    header = ",".join(label for _n, _t, label in PLAYER_COLUMNS)
    values = ["+10" if i == 29 else ("abc" if i == 4 else "") for i in range(30)]
    with open(path, "w", encoding="utf-8") as out:
        out.write(header + "\n" + ",".join(["7", "T"] + values) + "\n")
    row = read_box_score_csv(spark, "player_stats", path).first()
    assert row["game_id"] == 7 and row["plus_minus"] == 10 and row["points"] is None


def test_stored_tables_round_trip(spark, odd, scratch):
    for name, table in (("player_box", "player_stats"), ("game_log", "games")):
        source = player_box(spark, odd) if name == "player_box" else game_log(spark, odd)
        write_box_score_csv(source, table, f"{scratch}/{table}")
        back = read_box_score_csv(spark, table, f"{scratch}/{table}")
        assert as_bag(source.collect()) == as_bag(back.collect())


def test_inferred_read_types_the_numbers(spark, sf0001, scratch):
    from courtside.sources.csv_files import read_box_score_csv_inferred
    from courtside.sources.tables import team_box

    write_box_score_csv(team_box(spark, sf0001), "team_stats", f"{scratch}/t")
    back = read_box_score_csv_inferred(spark, "team_stats", f"{scratch}/t")
    types = dict(back.dtypes)
    assert back.columns[:3] == ["game_id", "team", "minutes"]
    assert types["points"] == "int" and types["fouls"] == "int"
    assert back.count() == team_box(spark, sf0001).count()


def test_export_and_dedup_jobs_match_sql(spark, odd):
    from courtside.plans import exports
    from tests.helpers import assert_same_rows

    assert_same_rows(exports.export_box_score_csv(spark, odd), odd, exports.EXPORT_COUNTS_SQL)
    assert_same_rows(exports.load_box_score_csv(spark, odd), odd, exports.LOAD_PLAYER_LINES_SQL)
    assert_same_rows(exports.dedup_exports(spark, odd), odd, exports.DEDUP_COUNTS_SQL)


def test_a_file_with_other_headers_is_refused(spark, scratch):
    import pytest

    from courtside.schema import PLAYER_COLUMNS

    path = f"{scratch}/bad.csv"
    labels = [label for _n, _t, label in PLAYER_COLUMNS]
    header = ",".join([labels[1], labels[0]] + labels[2:])  # first two labels swapped
    with open(path, "w", encoding="utf-8") as out:
        out.write(header + "\n" + ",".join(["T", "7"] + [""] * 30) + "\n")
    with pytest.raises(Exception):
        read_box_score_csv(spark, "player_stats", path).collect()
