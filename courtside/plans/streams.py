"""Streaming jobs over a data folder.

Each job reads its table as a file stream (in stored order, a bounded number
of bytes per micro-batch), runs until the stream is drained, and returns the current
result. Outputs and the stream checkpoint live in a fresh folder under the
session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.schema import CAPTURE_SCHEMA, PLAYER_SCHEMA
from courtside.sources.tables import crawl_ranges
from courtside.streaming import aggregates
from courtside.streaming import ingest as stream_ingest
from courtside.workspace import fresh_folder


# Stored bytes that a micro-batch reads. Each one has a fixed cost (its jobs, its
# state and its output folders), so small files are taken together.
BATCH_BYTES = 512 << 20


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """The stored table ``name`` of ``folder`` (and any later files of it) as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    )


def capture_status_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Captures per UTC fetch hour and status, counted as a stream."""
    out = fresh_folder(spark, "status-hourly")
    source = table_stream(spark, folder, "page_captures", CAPTURE_SCHEMA)
    aggregates.stream_status_hourly(spark, source, out, f"{out}/_checkpoint")
    return aggregates.read_status_hourly(spark, out)


def stream_player_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean points, rebounds and assists per player, kept current as a stream."""
    out = fresh_folder(spark, "player-averages")
    source = table_stream(spark, folder, "player_box", PLAYER_SCHEMA)
    aggregates.stream_player_averages(spark, source, out, f"{out}/_checkpoint")
    return aggregates.read_player_averages(spark, out)


def stream_capture_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl job run as a stream; the current outcome per game id."""
    out = fresh_folder(spark, "stream-ingest")
    source = table_stream(spark, folder, "page_captures", CAPTURE_SCHEMA)
    stream_ingest.start_capture_ingest(crawl_ranges(spark, folder), source, out, f"{out}/_checkpoint")
    return stream_ingest.current_tables(spark, out)["outcomes"]
