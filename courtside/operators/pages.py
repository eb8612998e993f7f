"""Match pages to box-score rows.

``parse_pages`` is the only Python stage: it sends page id and HTML to
Python workers in Arrow batches and gets back the raw selector texts (see
``courtside.functions.html``). Everything after it is a native expression
over that small result: unnesting tables and rows, stripping, splitting
shot cells, checking widths, attributing teams and casting.

Validation happens while a page is still one nested row, so a bad cell
anywhere rejects the whole page without any shuffle or anti-join.
"""

from __future__ import annotations

import codecs
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import courtside
from courtside.functions.cells import (
    drop_positions,
    expand_cells,
    expand_raw_cells,
    parse_int,
    period_strings,
    referee_columns,
    split_shots,
    strip_text,
)
from courtside.schema import PLAYER_VALUE_COLUMNS, TEAM_VALUE_COLUMNS

_TEXT = T.StringType()
_TEXTS = T.ArrayType(T.StringType())
TABLE_TYPE = T.StructType(
    [
        T.StructField("has_table", T.BooleanType()),
        T.StructField("rows", T.ArrayType(_TEXTS)),
    ]
)

PAGE_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("page_key", T.LongType()),
        T.StructField("home_name", _TEXT),
        T.StructField("home_score", _TEXT),
        T.StructField("away_name", _TEXT),
        T.StructField("away_score", _TEXT),
        T.StructField("spans", _TEXTS),
        T.StructField("played_at", _TEXT),
        T.StructField("referees", _TEXTS),
        T.StructField("venue", _TEXT),
        T.StructField("address", _TEXT),
        T.StructField("tables", T.ArrayType(TABLE_TYPE)),
        T.StructField("parse_error", _TEXT),
    ]
)

_PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(courtside.__file__)))

# Player rows expand to starter..plus_minus, totals rows to minutes..rating.
PLAYER_WIDTH = len(PLAYER_VALUE_COLUMNS)
TEAM_WIDTH = len(TEAM_VALUE_COLUMNS)
# Cells of a totals row that hold no team value: starter, jersey, name, +/-.
TOTALS_SKIPPED_CELLS = (0, 1, 2, 21)
# Pages per Arrow batch sent back from the parse stage. The input batch size
# is the session's spark.sql.execution.arrow.maxRecordsPerBatch; lower it
# when pages are very large.
OUTPUT_SLICE = 64


def _arrow_schema():
    import pyarrow as pa

    texts = pa.list_(pa.string())
    return pa.schema(
        [
            ("page_key", pa.int64()),
            ("home_name", pa.string()),
            ("home_score", pa.string()),
            ("away_name", pa.string()),
            ("away_score", pa.string()),
            ("spans", texts),
            ("played_at", pa.string()),
            ("referees", texts),
            ("venue", pa.string()),
            ("address", pa.string()),
            (
                "tables",
                pa.list_(pa.struct([("has_table", pa.bool_()), ("rows", pa.list_(texts))])),
            ),
            ("parse_error", pa.string()),
        ]
    )


def parse_pages(
    pages: DataFrame,
    key: str = "capture_id",
    html: str = "html",
    carry: tuple[str, ...] = (),
    keep_bodiless: bool = False,
    charset: str = "UTF-8",
) -> DataFrame:
    """Raw selector texts of every page with a body, keyed by ``page_key``.

    Only the key, the HTML and the ``carry`` columns (passed through
    unchanged, so that no join is needed afterwards) are sent to Python; a
    page that the parser cannot read at all gets ``parse_error`` and null
    fields instead of failing the task. With ``keep_bodiless``, rows without
    a body are kept too, with null fields. A body of bytes is text in
    ``charset`` (any that Python knows); bytes it can't hold become U+FFFD.
    """
    codecs.lookup(charset)
    package_root = _PACKAGE_ROOT
    carried_fields = [pages.schema[c] for c in carry]
    out_schema = T.StructType(PAGE_FIELDS_SCHEMA.fields + carried_fields)

    def parse_batches(batches):
        import sys

        if package_root not in sys.path:
            sys.path.insert(0, package_root)
        import pyarrow as pa

        from courtside.functions.html import empty_fields, failed_fields, page_fields
        from courtside.operators.pages import _arrow_schema

        schema = _arrow_schema()
        for batch in batches:
            # Parse and emit in slices so that an output batch stays small
            # however many pages the input batch holds.
            for start in range(0, batch.num_rows, OUTPUT_SLICE):
                part = batch.slice(start, OUTPUT_SLICE)
                rows = []
                for k, body in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if body is None:
                        fields = empty_fields()
                    else:
                        try:
                            if isinstance(body, bytes):
                                body = body.decode(charset, "replace")
                            fields = page_fields(body)
                        except Exception as error:  # a page must never fail the task
                            fields = failed_fields(error)
                    fields["page_key"] = k
                    rows.append(fields)
                parsed = pa.RecordBatch.from_pylist(rows, schema=schema)
                carried = [part.column(i) for i in range(2, part.num_columns)]
                names = schema.names + part.schema.names[2:]
                yield pa.RecordBatch.from_arrays(list(parsed.columns) + carried, names=names)

    source = pages if keep_bodiless else pages.where(F.col(html).isNotNull())
    source = source.select(F.col(key).cast("long").alias("page_key"), F.col(html), *carry)
    return source.mapInArrow(parse_batches, out_schema)


def game_id_of_url(url: Column) -> Column:
    """The trailing digits of a page URL as a game id (null when there are none)."""
    return F.regexp_extract(url, r"([0-9]+)\z", 1).try_cast("long")


# ----------------------------------------------------------------------------
# Selector results
# ----------------------------------------------------------------------------


def first_texts(fields: DataFrame) -> DataFrame:
    """(capture_id, home_name, away_name, played_at, venue) of each parsed page."""
    return fields.select(
        F.col("page_key").alias("capture_id"), "home_name", "away_name", "played_at", "venue"
    )


def period_span_texts(fields: DataFrame) -> DataFrame:
    """(capture_id, pos, text) of every span of the period-score row."""
    return fields.select(
        F.col("page_key").alias("capture_id"), F.posexplode("spans").alias("pos", "text")
    ).select("capture_id", F.col("pos").cast("int"), "text")


def _tables(fields: DataFrame, *extra: str) -> DataFrame:
    """(page_key, extra..., table_pos, has_table, rows) per stats container."""
    return fields.select(
        "page_key", *extra, F.posexplode("tables").alias("table_pos", "table")
    ).select(
        "page_key",
        *extra,
        F.col("table_pos").cast("int"),
        F.col("table.has_table").alias("has_table"),
        F.col("table.rows").alias("rows"),
    )


def table_rows(fields: DataFrame) -> DataFrame:
    """(capture_id, table_pos, row_pos, cells): stripped td texts of every row."""
    tables = _tables(fields).where(F.col("has_table"))
    return tables.select(
        F.col("page_key").alias("capture_id"),
        "table_pos",
        F.posexplode("rows").alias("row_pos", "raw"),
    ).select(
        "capture_id",
        "table_pos",
        F.col("row_pos").cast("int"),
        F.transform("raw", strip_text).alias("cells"),
    )


def stripped_cells(fields: DataFrame) -> DataFrame:
    """(capture_id, table_pos, row_pos, cell_pos, text) for every td, stripped."""
    tables = _tables(fields).where(F.col("has_table"))
    rows = tables.select(
        F.col("page_key").alias("capture_id"),
        "table_pos",
        F.posexplode("rows").alias("row_pos", "raw"),
    )
    return rows.select(
        "capture_id",
        "table_pos",
        F.col("row_pos").cast("int"),
        F.posexplode("raw").alias("cell_pos", "raw_text"),
    ).select(
        "capture_id",
        "table_pos",
        "row_pos",
        F.col("cell_pos").cast("int"),
        strip_text(F.col("raw_text")).alias("text"),
    )


def shot_cells(cells: DataFrame) -> DataFrame:
    """split_shots of every stripped cell holding '/'."""
    shots = cells.where(F.col("text").contains("/"))
    parts = split_shots(F.col("text"))
    return shots.select(
        "capture_id",
        "table_pos",
        "row_pos",
        "cell_pos",
        parts["valid"].alias("valid"),
        parts["made"].alias("made"),
        parts["att"].alias("att"),
        parts["pct"].alias("pct"),
    )


def expanded_rows(rows: DataFrame) -> DataFrame:
    """(capture_id, table_pos, row_pos, values) of table rows."""
    return rows.select(
        "capture_id", "table_pos", "row_pos", expand_cells(F.col("cells")).alias("values")
    )


def player_rows(fields: DataFrame) -> DataFrame:
    """(capture_id, table_pos, row_pos, cells) of rows 2 .. n-2 of each table.

    The two header rows and the last (totals) row are dropped; the table
    size is known on the nested row, so no aggregate or join is needed.
    """
    tables = _tables(fields).where(F.col("has_table"))
    rows = tables.select(
        F.col("page_key").alias("capture_id"),
        "table_pos",
        F.size("rows").alias("_n"),
        F.posexplode("rows").alias("row_pos", "raw"),
    )
    return rows.where((F.col("row_pos") >= 2) & (F.col("row_pos") < F.col("_n") - 1)).select(
        "capture_id",
        "table_pos",
        F.col("row_pos").cast("int"),
        F.transform("raw", strip_text).alias("cells"),
    )


def totals_rows(fields: DataFrame) -> DataFrame:
    """(capture_id, table_pos, cells): the last row of each table with rows."""
    tables = _tables(fields).where(F.col("has_table") & (F.size("rows") > 0))
    return tables.select(
        F.col("page_key").alias("capture_id"),
        "table_pos",
        F.transform(F.element_at("rows", -1), strip_text).alias("cells"),
    )


def totals_cells(totals: DataFrame) -> DataFrame:
    """Totals rows without cells 0, 1, 2 and 21."""
    return totals.select(
        "capture_id", "table_pos", drop_positions(F.col("cells"), TOTALS_SKIPPED_CELLS).alias("cells")
    )


def team_of_table(table_pos: Column, home: Column, away: Column) -> Column:
    """The first stats table belongs to the home team, every later one to the away team."""
    return F.when(table_pos == 0, home).otherwise(away)


def team_attribution(fields: DataFrame) -> DataFrame:
    """(capture_id, table_pos, team) for every stats table that has rows."""
    tables = _tables(fields, "home_name", "away_name").where(
        F.col("has_table") & (F.size("rows") > 0)
    )
    return tables.select(
        F.col("page_key").alias("capture_id"),
        "table_pos",
        team_of_table(F.col("table_pos"), F.col("home_name"), F.col("away_name")).alias("team"),
    )


def period_scores(fields: DataFrame) -> DataFrame:
    """(capture_id, home_periods, away_periods) for pages with any period span."""
    home, away = period_strings(F.col("spans"))
    return fields.where(F.size("spans") > 0).select(
        F.col("page_key").alias("capture_id"),
        home.alias("home_periods"),
        away.alias("away_periods"),
    )


def referee_slots(fields: DataFrame) -> DataFrame:
    """(capture_id, referee_count, referee_1..3) for pages with a referees block."""
    slots = referee_columns(F.col("referees"))
    return fields.where(F.col("referees").isNotNull()).select(
        F.col("page_key").alias("capture_id"),
        F.size("referees").cast("int").alias("referee_count"),
        *[s.alias(f"referee_{i + 1}") for i, s in enumerate(slots)],
    )


# ----------------------------------------------------------------------------
# Page validation and the three box-score extractions
# ----------------------------------------------------------------------------


def _player_values(rows: Column) -> Column:
    """Expanded values of a table's player rows (all rows but the two first and the last)."""
    kept = F.slice(rows, F.lit(3), F.greatest(F.size(rows) - 3, F.lit(0)))
    return F.transform(kept, expand_raw_cells)


def _totals_values(rows: Column) -> Column:
    return expand_raw_cells(drop_positions(F.element_at(rows, -1), TOTALS_SKIPPED_CELLS))


def with_checks(fields: DataFrame) -> DataFrame:
    """Expand every stats row once and add the page verdicts of the three extractions.

    New columns: ``player_values`` (per table, the values of each player
    row), ``totals_values`` (per table, the values of its totals row), and
    the verdicts. games_ok: every header element is present, at least eight
    period spans and exactly three referees. players_ok: games_ok, every
    stats container has a table with rows, and every player row expands to
    30 values. teams_ok: players_ok and every totals row expands to 26
    values. ``detail`` says why a page fails, for the rejects table.

    The expansion is generated as one row per page. A filter on a verdict is
    moved below a projection, with a copy of all that it needs, but not below a
    generator, so each cell is expanded once.
    """
    tables = F.coalesce(F.col("tables"), F.array().cast(T.ArrayType(TABLE_TYPE)))
    expansion = F.struct(
        F.forall(tables, lambda t: t["has_table"] & (F.size(t["rows"]) > 0)).alias("_tables_ok"),
        F.transform(tables, lambda t: _player_values(t["rows"])).alias("player_values"),
        F.transform(
            tables, lambda t: F.when(F.size(t["rows"]) > 0, _totals_values(t["rows"]))
        ).alias("totals_values"),
    )
    expanded = fields.select("*", F.inline(F.array(expansion)))

    header = ["home_name", "home_score", "away_name", "away_score", "played_at", "venue", "address"]
    header_ok = F.lit(True)
    for name in header:
        header_ok = header_ok & F.col(name).isNotNull()
    rows_ok = F.forall(
        "player_values",
        lambda t: F.coalesce(
            F.forall(t, lambda v: v.isNotNull() & (F.size(v) == PLAYER_WIDTH)), F.lit(False)
        ),
    )
    totals_ok = F.forall(
        "totals_values", lambda v: F.coalesce(F.size(v) == TEAM_WIDTH, F.lit(False))
    )
    flags = expanded.select(
        "*",
        F.col("parse_error").isNull().alias("_readable"),
        header_ok.alias("_header_ok"),
        F.coalesce(F.size("spans") >= 8, F.lit(False)).alias("_spans_ok"),
        F.coalesce(F.size("referees") == 3, F.lit(False)).alias("_refs_ok"),
        rows_ok.alias("_rows_ok"),
        totals_ok.alias("_totals_ok"),
    )
    games_ok = F.col("_readable") & F.col("_header_ok") & F.col("_spans_ok") & F.col("_refs_ok")
    players_ok = games_ok & F.col("_tables_ok") & F.col("_rows_ok")
    teams_ok = players_ok & F.col("_totals_ok")
    referee_count = F.coalesce(F.size("referees"), F.lit(0)).cast("string")
    detail = (
        F.when(~F.col("_readable"), F.concat(F.lit("unreadable page: "), "parse_error"))
        .when(~F.col("_header_ok"), F.lit("a header element is missing"))
        .when(~F.col("_spans_ok"), F.lit("fewer than eight period spans"))
        .when(~F.col("_refs_ok"), F.concat(F.lit("referee count is "), referee_count))
        .when(~F.col("_tables_ok"), F.lit("a stats container has no table or the table has no rows"))
        .when(~F.col("_rows_ok"), F.lit("a player row has a malformed shot cell or is not 30 values wide"))
        .when(~F.col("_totals_ok"), F.lit("a totals row has a malformed shot cell or is not 26 values wide"))
    )
    checked = flags.select(
        "*",
        games_ok.alias("games_ok"),
        players_ok.alias("players_ok"),
        teams_ok.alias("teams_ok"),
        detail.alias("detail"),
    )
    return checked.drop(
        "_readable", "_header_ok", "_spans_ok", "_refs_ok", "_tables_ok", "_rows_ok", "_totals_ok"
    )


def game_columns(game_id: Column) -> list[Column]:
    """The games-table columns of a checked page (header texts and slots)."""
    home_periods, away_periods = period_strings(F.col("spans"))
    refs = referee_columns(F.col("referees"))
    return [
        game_id.alias("game_id"),
        F.col("home_name").alias("home_team"),
        parse_int(F.col("home_score")).alias("home_score"),
        F.col("away_name").alias("away_team"),
        parse_int(F.col("away_score")).alias("away_score"),
        home_periods.alias("home_periods"),
        away_periods.alias("away_periods"),
        F.col("played_at"),
        refs[0].alias("referee_1"),
        refs[1].alias("referee_2"),
        refs[2].alias("referee_3"),
        F.col("venue"),
        F.col("address"),
    ]


def bind_values(values: Column, columns) -> list[Column]:
    """Name positional values and type them: integers parsed, '' as null text."""
    out = []
    for i, (name, dtype, _header) in enumerate(columns):
        text = F.get(values, i)
        if isinstance(dtype, T.IntegerType):
            out.append(parse_int(text).alias(name))
        else:
            out.append(F.nullif(text, F.lit("")).alias(name))
    return out


def player_lines_of(checked: DataFrame, *keep: str) -> DataFrame:
    """(keep..., team, table_pos, line_pos, values) of every player row of checked pages."""
    tables = checked.select(
        *keep,
        "home_name",
        "away_name",
        F.posexplode("player_values").alias("table_pos", "lines"),
    )
    team = team_of_table(F.col("table_pos"), F.col("home_name"), F.col("away_name"))
    return tables.select(
        *keep,
        team.alias("team"),
        F.col("table_pos").cast("int"),
        F.posexplode("lines").alias("line_pos", "values"),
    )


def totals_of(checked: DataFrame, *keep: str) -> DataFrame:
    """(keep..., team, table_pos, values) of the totals row of every table."""
    tables = checked.select(
        *keep,
        "home_name",
        "away_name",
        F.posexplode("totals_values").alias("table_pos", "values"),
    )
    team = team_of_table(F.col("table_pos"), F.col("home_name"), F.col("away_name"))
    return tables.select(*keep, team.alias("team"), F.col("table_pos").cast("int"), "values")


def player_line_count(checked: DataFrame) -> Column:
    """Number of player rows over all stats tables of a checked page."""
    return F.aggregate(F.col("player_values"), F.lit(0), lambda acc, t: acc + F.size(t))


def flat_lines(fields: DataFrame) -> DataFrame:
    """Player rows of parsed pages with their team and expanded values, unvalidated.

    ``fields`` carries ``game_id`` next to the parse result. Columns:
    capture_id, game_id, team, table_pos, row_pos, values (null when a shot
    cell is malformed).
    """
    tables = _tables(fields, "game_id", "home_name", "away_name").where(F.col("has_table"))
    team = team_of_table(F.col("table_pos"), F.col("home_name"), F.col("away_name"))
    rows = tables.select(
        F.col("page_key").alias("capture_id"),
        "game_id",
        team.alias("team"),
        "table_pos",
        F.size("rows").alias("_n"),
        F.posexplode("rows").alias("row_pos", "raw"),
    )
    kept = rows.where((F.col("row_pos") >= 2) & (F.col("row_pos") < F.col("_n") - 1))
    return kept.select(
        "capture_id",
        "game_id",
        "team",
        "table_pos",
        F.col("row_pos").cast("int"),
        expand_cells(F.transform("raw", strip_text)).alias("values"),
    )


def layout_drift(checked: DataFrame, recent_days: int = 7) -> DataFrame:
    """Failed 200 pages grouped by kind of failure, with when each kind was seen.

    ``checked`` carries each page's ``url`` and ``fetched_at``. Columns:
    kind, pages, urls (distinct, estimated), first_seen, last_seen,
    example_url, recent_pages (failures fetched in the last ``recent_days``
    days of the data) and recent_share (their share of all pages fetched in
    that window). A new kind, or a recent share that climbs, warns that the
    site's markup has changed before extraction breaks outright.
    """
    latest = checked.agg(F.max("fetched_at")).first()[0]
    if latest is None:
        since = F.lit(None).cast("timestamp")
    else:
        since = F.lit(latest) - F.make_interval(days=F.lit(recent_days))
    recent_total = checked.where(F.col("fetched_at") >= since).count()
    failed = checked.where(~F.col("teams_ok")).select(
        F.regexp_replace(F.col("detail"), "[0-9]+", "N").alias("kind"), "url", "fetched_at"
    )
    recent = F.count(F.when(F.col("fetched_at") >= since, 1))
    return failed.groupBy("kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.approx_count_distinct("url").alias("urls"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min("url").alias("example_url"),
        recent.alias("recent_pages"),
        (recent / F.lit(max(recent_total, 1))).alias("recent_share"),
    )
