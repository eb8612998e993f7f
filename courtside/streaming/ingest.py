"""The crawl job run continuously as page captures arrive.

The stream of captures is read in arrival order. Each micro-batch first finds
the newest capture of every URL in it, on narrow columns, and drops those that
are not newer than the URL's current capture: a late-arriving older fetch never
replaces a newer one. Only the pages that are left are parsed, with the batch
job's rules, and their games, player lines, team totals, rejects and outcomes
are written as that batch's changes (see ``changelog``), as are the fetch time
and capture id of each URL's new current capture.

The current tables are, for every game id, the rows written by the latest
batch that touched it (``current_tables``). Before the first batch, every
frontier id is written as not yet captured. A replayed batch compares itself
only with the batches before it and rewrites only its own folders, so a restart
never duplicates anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.crawl import frontier_heads, game_frontier, latest_capture_heads
from courtside.plans.ingest import OUTPUT_TABLES, OUTPUT_SCHEMAS, outputs_from, parse_chosen
from courtside.schema import CAPTURE_SCHEMA
from courtside.streaming.changelog import (
    batch_path,
    committed_snapshot,
    compact_keyed,
    read_changes,
    write_batch,
    write_snapshot,
)
from courtside.workspace import cut_lineage, path_exists

BOOTSTRAP_BATCH = -1
# Each URL's current capture, by the batch that brought it.
CURRENT_CAPTURES = "current_captures"
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("capture_id", T.LongType()),
    ]
)


def newer_captures(captures: DataFrame, current: DataFrame) -> DataFrame:
    """The newest capture of each URL, without its body, where it beats the current one.

    ``current`` holds the captures that were current once (CURRENT_SCHEMA).
    """
    known = current.groupBy("url").agg(F.max(F.struct("fetched_at", "capture_id")).alias("_known"))
    newest = latest_capture_heads(captures).join(known, "url", "left")
    newer = F.col("_known").isNull() | (F.struct("fetched_at", "capture_id") > F.col("_known"))
    return newest.where(newer).drop("_known")


def _write_outputs(heads: DataFrame, captures: DataFrame, out_dir: str, batch_id: int) -> None:
    # A capture stored twice is still one page.
    checked = cut_lineage(parse_chosen(heads, captures).dropDuplicates(["page_key", "game_id"]))
    outputs = outputs_from(heads, checked)
    # Outcomes last: a batch's changes count once its outcome rows exist.
    for name in [n for n in OUTPUT_TABLES if n != "outcomes"] + ["outcomes"]:
        write_batch(outputs[name], f"{out_dir}/{name}", batch_id)


def start_capture_ingest(
    ranges: DataFrame, captures_stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True
):
    """Start the continuous crawl job; returns the streaming query."""
    spark = ranges.sparkSession
    frontier = cut_lineage(game_frontier(ranges))
    current_dir = f"{out_dir}/{CURRENT_CAPTURES}"

    if not path_exists(spark, batch_path(f"{out_dir}/outcomes", BOOTSTRAP_BATCH)):
        nothing = spark.createDataFrame([], CAPTURE_SCHEMA)
        _write_outputs(cut_lineage(frontier_heads(frontier, nothing)), nothing, out_dir, BOOTSTRAP_BATCH)

    def process(captures: DataFrame, batch_id: int) -> None:
        before = read_changes(spark, current_dir, CURRENT_SCHEMA).where(F.col("batch") < batch_id)
        newer = cut_lineage(newer_captures(captures, before))
        heads = cut_lineage(frontier.join(newer, "url").select("game_id", "url", "capture_id", "status"))
        _write_outputs(heads, captures, out_dir, batch_id)
        write_batch(newer.select(*CURRENT_SCHEMA.fieldNames()), current_dir, batch_id)

    writer = (
        captures_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def current_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The current games, player_stats, team_stats, rejects and outcomes tables."""
    outcomes = read_changes(spark, f"{out_dir}/outcomes", OUTPUT_SCHEMAS["outcomes"])
    latest = outcomes.groupBy("game_id").agg(F.max("batch").alias("batch"))
    tables = {}
    for name in OUTPUT_TABLES:
        changes = read_changes(spark, f"{out_dir}/{name}", OUTPUT_SCHEMAS[name])
        tables[name] = changes.join(latest, ["game_id", "batch"], "left_semi").drop("batch")
    return tables


def compact_ingest(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the five current tables and the current captures up to the latest finished batch.

    A batch is finished once its outcomes are written (they are written
    last). Every table's snapshot keeps, per game id, the rows of the
    latest batch up to then, with their batch numbers, so readers resolve
    the same tables with or without it. Returns the batch compacted to.
    """
    outcomes = read_changes(spark, f"{out_dir}/outcomes", OUTPUT_SCHEMAS["outcomes"])
    upto = outcomes.agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    latest = (
        outcomes.where(F.col("batch") <= upto).groupBy("game_id").agg(F.max("batch").alias("batch"))
    )
    latest = cut_lineage(latest)
    compact_keyed(spark, f"{out_dir}/{CURRENT_CAPTURES}", CURRENT_SCHEMA, ["url"])
    for name in OUTPUT_TABLES:
        table_dir = f"{out_dir}/{name}"
        if committed_snapshot(spark, table_dir) == upto:
            continue
        changes = read_changes(spark, table_dir, OUTPUT_SCHEMAS[name]).where(F.col("batch") <= upto)
        write_snapshot(changes.join(latest, ["game_id", "batch"], "left_semi"), table_dir, upto)
    return upto
