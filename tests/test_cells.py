from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtside.functions import cells


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text",
    [" a ", "\ta b\n", "\xa0x　", "\x1c\x1fy\x85", "   z   ", "", "   ", "in  ner"],
)
def test_strip_text_matches_python_strip(spark, text):
    assert _one(spark, cells.strip_text, text) == text.strip()


def test_strip_text_is_idempotent(spark):
    assert _one(spark, lambda c: cells.strip_text(cells.strip_text(c)), " \t a b \xa0") == "a b"


@pytest.mark.parametrize(
    "cell, expected",
    [
        ("5/8 62,5%", (True, "5", "8", "62,5")),
        ("0/0 0%", (True, "0", "0", "0")),
        ("3/7 42,9", (True, "3", "7", "42,9")),
        ("3/7 %%4%%", (True, "3", "7", "4")),
        ("3/7", (False, None, None, None)),
        ("3/7  42,9%", (False, None, None, None)),
        ("1/2/3 50%", (False, None, None, None)),
        ("A B/C", (False, None, None, None)),
        ("3/7 4/5%", (True, "3", "7", "4/5")),
        ("/ ", (True, "", "", "")),
    ],
)
def test_split_shots(spark, cell, expected):
    assert tuple(_one(spark, cells.split_shots, cell)) == expected


def test_expand_cells_widens_shot_cells_and_normalises_names(spark):
    df = spark.createDataFrame([(["*", "00", "D´ARCO, A.", "5/8 62,5%", "2"],)], "c array<string>")
    got = df.select(cells.expand_cells(F.col("c"))).first()[0]
    assert got == ["*", "00", "D'ARCO, A.", "5", "8", "62,5", "2"]


def test_expand_cells_is_null_with_a_bad_shot_cell(spark):
    df = spark.createDataFrame([(["x", "3/7", "1"],)], "c array<string>")
    assert df.select(cells.expand_cells(F.col("c"))).first()[0] is None


@pytest.mark.parametrize(
    "text, expected", [("10", 10), ("+10", 10), ("-3", -3), ("", None), ("-", None), ("1.5", None), (" 4", None), (None, None)]
)
def test_parse_int(spark, text, expected):
    assert _one(spark, cells.parse_int, text) == expected


def test_drop_positions_ignores_missing_positions(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"],)], "c array<string>")
    assert df.select(cells.drop_positions(F.col("c"), (0, 1, 2, 21))).first()[0] == ["d"]


def test_period_strings_and_referee_columns(spark):
    df = spark.createDataFrame(
        [([str(i) for i in range(10)], ["R1", "", "R3"]), (["1"] * 7, ["R1", "R2"])],
        "s array<string>, r array<string>",
    )
    home, away = cells.period_strings(F.col("s"))
    rows = df.select(home, away, *cells.referee_columns(F.col("r"))).collect()
    assert tuple(rows[0]) == ("0,1,2,3", "4,5,6,7", "R1", None, "R3")
    assert tuple(rows[1]) == (None, None, None, None, None)


@pytest.mark.parametrize(
    "text, expected", [("31:02", 1862), ("120:00", 7200), ("5:7", None), ("05:60", None), ("", None), (None, None)]
)
def test_minutes_to_seconds(spark, text, expected):
    assert _one(spark, cells.minutes_to_seconds, text) == expected


@pytest.mark.parametrize(
    "text, expected", [("62,5", Decimal("62.5")), ("100,0", Decimal("100.0")), ("62.5", None), ("62,55", None), ("", None)]
)
def test_comma_decimal(spark, text, expected):
    assert _one(spark, cells.comma_decimal, text) == expected


def test_played_at_timestamp(spark):
    import datetime

    assert _one(spark, cells.played_at_timestamp, "06/10/2023 - 20:45") == datetime.datetime(2023, 10, 6, 20, 45)
    assert _one(spark, cells.played_at_timestamp, "31/02/2023 - 20:45") is None
    assert _one(spark, cells.played_at_timestamp, "6/10/2023 - 20:45") is None


def test_parse_int_list(spark):
    assert _one(spark, cells.parse_int_list, "1,+2,-3") == [1, 2, -3]
    assert _one(spark, cells.parse_int_list, "1,,3") is None
    assert _one(spark, cells.parse_int_list_sum, "10,20") == 30


def test_played_at_ignores_the_session_time_zone(spark):
    import datetime

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        # 02:30 on a daylight-saving night does not exist in Madrid; the text is kept as written.
        assert _one(spark, cells.played_at_timestamp, "29/03/2026 - 02:30") == datetime.datetime(2026, 3, 29, 2, 30)
        assert _one(spark, cells.played_at_timestamp, "06/10/2023 - 24:00") is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rows_widened_as_one_text_equal_cells_widened_one_by_one(spark):
    texts = ["", "7", "O´X, A.", "Ñ, É.", " 1/2 5% ", "1/2 50,0%", "0/0 %%", "1/2 %5%6%%", "/ ", "a/b c/d", "1/2", "1 /2 3", "x\0y",
             "1/2 3 4", "\u3000", "\xa05", "-3", "a b", "%", "1/2 \n5", "1//2 3", "1/2 5%\0", "\x1f1/1 1%", "$1/\\2 3"]
    rows = [([t],) for t in texts] + [([a, b, "9"],) for a in texts for b in texts] + [([],), (None,), ([None, "1/2 3%"],)]
    df = spark.createDataFrame(rows, "cells array<string>").select(
        "cells",
        cells.expand_raw_cells(F.col("cells")).alias("found"),
        cells.expand_cells(F.transform("cells", cells.strip_text)).alias("expected"),
    )
    assert [r for r in df.collect() if r.found != r.expected] == []
