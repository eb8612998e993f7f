"""Property tests: Spark expressions against plain-Python statements of the rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions import cells

SPACES = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
CELL_ALPHABET = " /%1a\t\xa0´," + SPACES[:6]


def python_split_shots(text):
    parts = text.split(" ")
    if len(parts) != 2 or len(parts[0].split("/")) != 2:
        return (False, None, None, None)
    made, att = parts[0].split("/")
    return (True, made, att, parts[1].strip("%"))


def python_expand(cells_):
    out = []
    for c in cells_:
        if "/" in c:
            ok, made, att, pct = python_split_shots(c)
            if not ok:
                return None
            out += [made, att, pct]
        else:
            out.append(c.replace("´", "'"))
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=CELL_ALPHABET + "xyz", max_size=12), min_size=20, max_size=60))
def test_strip_and_split_follow_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    stripped = cells.strip_text(F.col("t"))
    rows = df.select("t", stripped.alias("s"), cells.split_shots(stripped).alias("p")).collect()
    for r in rows:
        assert r["s"] == r["t"].strip()
        if "/" in r["s"]:
            assert tuple(r["p"]) == python_split_shots(r["s"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.text(alphabet=CELL_ALPHABET + "xyz", max_size=10), max_size=8), min_size=10, max_size=30))
def test_expand_cells_follows_python(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "c array<string>")
    got = [r[0] for r in df.select(cells.expand_cells(F.col("c"))).collect()]
    assert got == [python_expand(r) for r in rows]


LINE = st.tuples(
    st.sampled_from(["A", "B", "C", None]),
    *[st.one_of(st.none(), st.integers(0, 12)) for _ in range(12)],
)
STAT_COLUMNS = ["points", "reb_total", "assists", "steals", "blocks", "turnovers",
                "fg2_att", "fg3_att", "fg2_made", "fg3_made", "ft_att", "ft_made"]
