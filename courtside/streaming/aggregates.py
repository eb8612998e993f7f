"""Streaming aggregates kept current as rows arrive.

Both queries read their table as a file stream, aggregate with Spark's
state store in update mode, and write each micro-batch's updated groups
through ``changelog``; the current result is the latest row of each group.
No watermark is set, because no arrival is ever too late to count: a
capture fetched long ago still counts in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.streaming.changelog import compact_keyed, latest_by_key, read_changes, write_batch

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("captures", T.LongType()),
    ]
)

AVERAGES_SCHEMA = T.StructType(
    [
        T.StructField("player", T.StringType()),
        T.StructField("avg_points", T.DoubleType()),
        T.StructField("avg_reb_total", T.DoubleType()),
        T.StructField("avg_assists", T.DoubleType()),
    ]
)


def hour_of(ts) -> F.Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def status_hourly_counts(captures: DataFrame) -> DataFrame:
    """(hour, status, captures): captures per UTC fetch hour and status."""
    return captures.groupBy(hour_of(F.col("fetched_at")).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("captures")
    )


def running_player_averages(lines: DataFrame) -> DataFrame:
    """Sums and counts per player, from which the means are taken."""
    return lines.groupBy("player").agg(
        F.sum(F.col("points").cast("long")).alias("points_sum"),
        F.count("points").alias("points_n"),
        F.sum(F.col("reb_total").cast("long")).alias("reb_sum"),
        F.count("reb_total").alias("reb_n"),
        F.sum(F.col("assists").cast("long")).alias("ast_sum"),
        F.count("assists").alias("ast_n"),
    ).select(
        "player",
        F.try_divide(F.col("points_sum"), F.col("points_n")).alias("avg_points"),
        F.try_divide(F.col("reb_sum"), F.col("reb_n")).alias("avg_reb_total"),
        F.try_divide(F.col("ast_sum"), F.col("ast_n")).alias("avg_assists"),
    )


def _run(updates: DataFrame, out_dir: str, checkpoint: str, once: bool):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/changes", batch_id)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def stream_status_hourly(
    spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str, once: bool = True
):
    """Start the hourly capture count over a streaming captures DataFrame."""
    return _run(status_hourly_counts(source), out_dir, checkpoint, once)


def read_status_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = read_changes(spark, f"{out_dir}/changes", HOURLY_SCHEMA)
    return latest_by_key(changes, ["hour", "status"])


def stream_player_averages(
    spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str, once: bool = True
):
    """Start the running player averages over a streaming player-lines DataFrame."""
    return _run(running_player_averages(source), out_dir, checkpoint, once)


def read_player_averages(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = read_changes(spark, f"{out_dir}/changes", AVERAGES_SCHEMA)
    return latest_by_key(changes, ["player"])


def compact_status_hourly(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the hourly counts so readers skip the older batch folders."""
    return compact_keyed(spark, f"{out_dir}/changes", HOURLY_SCHEMA, ["hour", "status"])


def compact_player_averages(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the player averages so readers skip the older batch folders."""
    return compact_keyed(spark, f"{out_dir}/changes", AVERAGES_SCHEMA, ["player"])
