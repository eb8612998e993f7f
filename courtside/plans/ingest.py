"""The crawl job: crawl ranges and captured pages to the box-score tables.

``run_ingest`` writes five tables into an output folder:

* ``games``: one row per accepted game id,
* ``player_stats``: the player lines of accepted games,
* ``team_stats``: one totals row per stats table of accepted games,
* ``rejects``: each failed game id with its class, status and a reason,
* ``outcomes``: one row per frontier id with its outcome and row counts.

Every frontier id ends in exactly one of ``games`` and ``rejects``; a
rejected id has no child rows. A failure anywhere on a page rejects the
whole game, because the three extractions are judged together on the
nested parse result before anything is unnested.

Pages are parsed once: the parse result is materialised in the checkpoint
directory and the four outputs are read from it. Writing replaces earlier
output in the same folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.crawl import (
    PAGES_PER_TASK,
    classify,
    frontier_heads,
    game_frontier,
    parse_captures,
)
from courtside.operators.joins import BROADCAST_ROWS, attach_per_key
from courtside.operators.pages import (
    bind_values,
    game_columns,
    parse_pages,
    player_lines_of,
    totals_of,
    with_checks,
)
from courtside.schema import (
    GAMES_SCHEMA,
    OUTCOME_SCHEMA,
    PLAYER_SCHEMA,
    PLAYER_VALUE_COLUMNS,
    REJECT_SCHEMA,
    TEAM_SCHEMA,
    TEAM_VALUE_COLUMNS,
)
from courtside.workspace import cut_lineage, path_exists, rename_path

OUTPUT_TABLES = ("games", "player_stats", "team_stats", "rejects", "outcomes")
OUTPUT_SCHEMAS = {
    "games": GAMES_SCHEMA,
    "player_stats": PLAYER_SCHEMA,
    "team_stats": TEAM_SCHEMA,
    "rejects": REJECT_SCHEMA,
    "outcomes": OUTCOME_SCHEMA,
}


def output_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}"


def parse_chosen(heads: DataFrame, captures: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """What the outputs read of the captures chosen in ``heads``, one row per game id.

    Ids join the captures before parsing: stale copies and pages of other ids are
    never parsed (a resume touches only its ids), and the parse result, which is
    many times wider, takes part in no join. Up to ``broadcast_rows`` ids come to the
    captures where these are read; otherwise both are dealt out by capture id, which
    moves each body once.
    """
    chosen = heads.where(F.col("capture_id").isNotNull()).select("capture_id", "game_id")
    count = chosen.count()
    if count <= broadcast_rows:
        found = captures.join(F.broadcast(chosen), "capture_id")
        fields = parse_captures(found, only_ok=True, carry=("game_id",))
    else:
        parts = max(captures.sparkSession.sparkContext.defaultParallelism, -(-count // PAGES_PER_TASK))
        bodies = captures.where("status = 200 AND html IS NOT NULL").select("capture_id", "html")
        ids = chosen.repartition(parts, "capture_id").hint("shuffle_hash")
        found = bodies.repartition(parts, "capture_id").join(ids, "capture_id")
        fields = parse_pages(found, carry=("game_id",))
    return with_checks(fields).drop("tables")


def build_outputs(frontier: DataFrame, captures: DataFrame) -> dict[str, DataFrame]:
    """The five output tables of the crawl job for the given frontier ids."""
    heads = cut_lineage(frontier_heads(frontier, captures))
    # Each page is parsed once, though the outputs read it several times.
    return outputs_from(heads, cut_lineage(parse_chosen(heads, captures)))


def page_tables(pages: DataFrame) -> dict[str, DataFrame]:
    """Games, player lines and team totals of accepted pages with their ``game_id``."""
    players = player_lines_of(pages, "game_id").select(
        "game_id", "team", *bind_values(F.col("values"), PLAYER_VALUE_COLUMNS)
    )
    teams = totals_of(pages, "game_id").select(
        "game_id", "team", *bind_values(F.col("values"), TEAM_VALUE_COLUMNS)
    )
    return {
        "games": pages.select(*game_columns(F.col("game_id"))),
        "player_stats": players,
        "team_stats": teams,
    }


def outputs_from(heads: DataFrame, checked: DataFrame) -> dict[str, DataFrame]:
    """The five output tables from frontier heads and checked (parsed) pages.

    ``heads`` has one row per frontier id with its chosen capture (see
    ``crawl.frontier_heads``); ``checked`` holds the parsed pages of these ids (see
    ``parse_chosen``).
    """
    outcomes = cut_lineage(classify(heads, checked))
    rejects = outcomes.where(F.col("outcome") == "reject").select(
        "game_id", "error_class", "status", "detail"
    )
    return {
        **page_tables(checked.where("teams_ok")),
        "rejects": rejects,
        "outcomes": outcomes.select(*OUTCOME_SCHEMA.fieldNames()),
    }


# Games and rejects come last: an id counts as done once it has a row there, so
# its other rows must exist by then.
WRITE_ORDER = ("player_stats", "team_stats", "outcomes", "games", "rejects")


def _write(tables: dict[str, DataFrame], out_dir: str) -> None:
    for name in WRITE_ORDER:
        tables[name].write.parquet(output_path(out_dir, name))


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMAS[table]).parquet(output_path(out_dir, table))


def run_ingest(ranges: DataFrame, captures: DataFrame, out_dir: str) -> DataFrame:
    """Run the crawl job into ``out_dir``; returns the outcome table read back.

    The folder must not hold tables of an earlier run: two runs never mix.
    An interrupted run is finished by ``resume_ingest``.
    """
    tables = build_outputs(game_frontier(ranges), captures)
    _write(tables, out_dir)
    return read_output(ranges.sparkSession, out_dir, "outcomes")


def _stored(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    path = output_path(out_dir, table)
    if path_exists(spark, path):
        return read_output(spark, out_dir, table)
    return spark.createDataFrame([], OUTPUT_SCHEMAS[table])


STAGED_SUFFIX = ".next"


def _finish_swaps(spark: SparkSession, out_dir: str) -> None:
    """Complete a table swap that an earlier resume left half done."""
    _finish_swaps_for(spark, out_dir, OUTPUT_TABLES)


def _finish_swaps_for(spark: SparkSession, out_dir: str, tables) -> None:
    for name in tables:
        target = output_path(out_dir, name)
        staged = target + STAGED_SUFFIX
        if path_exists(spark, staged) and not path_exists(spark, target):
            rename_path(spark, staged, target)


def _replace_table(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> None:
    """Replace a table so that its rows are never missing.

    The new rows are written to a staged folder first; then the current
    folder is moved aside (kept as ``<name>.replaced-<id>``) and the staged
    one takes its name. A stop between the two renames is completed by the
    next resume (``_finish_swaps``).
    """
    target = output_path(out_dir, name)
    staged = target + STAGED_SUFFIX
    df.write.mode("overwrite").parquet(staged)
    if path_exists(spark, target):
        rename_path(spark, target, f"{target}.replaced-{uuid.uuid4().hex[:12]}")
    rename_path(spark, staged, target)


def _finished_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outcome rows of all ids with a games or rejects row, from the other tables."""
    lines = [
        _stored(spark, out_dir, table).groupBy("game_id").agg(F.count(F.lit(1)).cast("int").alias(name))
        for table, name in (("player_stats", "player_lines"), ("team_stats", "team_lines"))
    ]
    games = _stored(spark, out_dir, "games").select(
        "game_id",
        F.lit("game").alias("outcome"),
        F.lit(None).cast("string").alias("error_class"),
        F.lit(200).alias("status"),
    )
    rejects = _stored(spark, out_dir, "rejects").select(
        "game_id", F.lit("reject").alias("outcome"), "error_class", "status"
    )
    found = games.unionByName(rejects).join(lines[0], "game_id", "left").join(lines[1], "game_id", "left")
    return found.na.fill(0, ["player_lines", "team_lines"]).select(*OUTCOME_SCHEMA.fieldNames())


def resume_ingest(ranges: DataFrame, captures: DataFrame, out_dir: str) -> DataFrame:
    """Finish an interrupted crawl job in ``out_dir``.

    Ids with a games or rejects row are done and are not touched. For every
    other frontier id, child rows left by the interrupted run are dropped,
    and the id is processed again. Running it on a finished folder changes
    nothing. Returns the outcome table of all frontier ids.
    """
    spark = ranges.sparkSession
    _finish_swaps(spark, out_dir)
    frontier = game_frontier(ranges)
    done = (
        _stored(spark, out_dir, "games").select("game_id")
        .unionByName(_stored(spark, out_dir, "rejects").select("game_id"))
        .distinct()
    )
    todo = cut_lineage(frontier.join(done, "game_id", "left_anti"))
    new = build_outputs(todo, captures)
    unfinished = todo.select("game_id")
    finished = cut_lineage(_finished_outcomes(spark, out_dir))

    # Child tables and outcomes lose the rows of unfinished ids and gain the
    # new ones; each is staged and swapped in, never rewritten in place.
    for name in ("player_stats", "team_stats", "outcomes"):
        if name == "outcomes":
            kept = finished
        else:
            stored = _stored(spark, out_dir, name)
            kept = attach_per_key(stored, unfinished, ["game_id"], how="left_anti")
        _replace_table(spark, kept.unionByName(new[name]), out_dir, name)
    # Games and rejects last: an id counts as done only once its rows exist.
    for name in ("games", "rejects"):
        new[name].write.mode("append").parquet(output_path(out_dir, name))
    return read_output(spark, out_dir, "outcomes")


def upsert_games(
    stored: dict[str, DataFrame], crawl: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Merge a crawl's accepted games into stored exports.

    ``stored`` and ``crawl`` map ``games``, ``player_stats`` and
    ``team_stats`` to DataFrames. Every stored row of an accepted game id is
    replaced by the crawl's rows; other stored rows, repeats included, stay.
    Merging the same crawl again gives the same tables.
    """
    accepted = crawl["games"].select("game_id").distinct()
    merged = {}
    for name in ("games", "player_stats", "team_stats"):
        # Stored copies of one game may be many: this join keeps them from
        # landing in one task.
        kept = attach_per_key(stored[name], accepted, ["game_id"], how="left_anti")
        merged[name] = kept.unionByName(crawl[name].select(*stored[name].columns))
    return merged


EXPORT_SCHEMAS = {"games": GAMES_SCHEMA, "player_stats": PLAYER_SCHEMA, "team_stats": TEAM_SCHEMA}


def merge_into_exports(spark: SparkSession, crawl_dir: str, export_dir: str) -> None:
    """Merge a finished crawl run into an export folder, in place.

    ``crawl_dir`` holds a crawl job's output and ``export_dir`` the three
    exported tables (``games``, ``player_stats``, ``team_stats``). Every
    stored row of an accepted game id is replaced by the crawl's rows; other
    rows stay. Each table is replaced by a staged copy swapped in by rename,
    and merging the same crawl twice gives the same tables.
    """
    # A swap that an earlier merge left half done is completed before any read.
    _finish_swaps_for(spark, export_dir, EXPORT_SCHEMAS)
    crawl_tables = {n: read_output(spark, crawl_dir, n) for n in EXPORT_SCHEMAS}
    stored = {
        n: spark.read.schema(schema).parquet(output_path(export_dir, n))
        for n, schema in EXPORT_SCHEMAS.items()
    }
    merged = upsert_games(stored, crawl_tables)
    for name, df in merged.items():
        _replace_table(spark, df, export_dir, name)
