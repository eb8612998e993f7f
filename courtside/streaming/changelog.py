"""Exactly-once outputs of streaming queries as per-batch change folders.

A micro-batch writes the rows it changes into ``<table>/batch=<id>``,
replacing that folder if the batch is replayed after a restart, so a
restarted query never counts anything twice. The current state of a table
is, for every key, the rows of the latest batch that wrote that key.
Readers resolve it with one aggregate over the keys, and nothing is ever
rewritten in place.

Compaction writes the resolved rows up to some batch n, each keeping the
batch it came from, as a snapshot next to the table
(``<table>_snapshot/upto=<n>``), marked committed only once complete.
Readers then take the newest committed snapshot plus the batches after it;
older batch folders are skipped by partition pruning (and left in place).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.workspace import list_folders, path_exists


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch's changed rows; a replayed batch replaces its own folder."""
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def snapshot_root(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_snapshot"


def committed_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """The batch the newest committed snapshot of a table goes up to, if any."""
    root = snapshot_root(table_dir)
    done = [
        int(name.split("=", 1)[1])
        for name in list_folders(spark, root)
        if name.startswith("upto=") and path_exists(spark, f"{root}/{name}/_committed")
    ]
    return max(done) if done else None


def read_changes(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """Rows with a ``batch`` column: the newest committed snapshot and every later batch."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch", T.IntegerType())])
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], with_batch)
    changes = spark.read.schema(schema).option("basePath", table_dir).parquet(table_dir).select(
        *schema.fieldNames(), F.col("batch").cast("int")
    )
    upto = committed_snapshot(spark, table_dir)
    if upto is None:
        return changes
    snapshot = spark.read.schema(with_batch).parquet(f"{snapshot_root(table_dir)}/upto={upto}/rows")
    return snapshot.unionByName(changes.where(F.col("batch") > upto))


def latest_by_key(changes: DataFrame, keys: list[str], keep_batch: bool = False) -> DataFrame:
    """Rows of the latest batch per key; null keys are keys like any other.

    The latest batch per key is an aggregate with a map-side partial step;
    rows are then matched to it with a null-safe join.
    """
    latest = changes.groupBy(*keys).agg(F.max("batch").alias("_latest"))
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & changes[k].eqNullSafe(latest[k])
    cond = cond & (changes["batch"] == latest["_latest"])
    rows = changes.join(latest, cond, "left_semi")
    return rows if keep_batch else rows.drop("batch")


def write_snapshot(resolved: DataFrame, table_dir: str, upto: int) -> None:
    """Write resolved rows (with their ``batch``) as the snapshot up to ``upto``.

    The commit marker is written last, so readers never see a partial one.
    """
    path = f"{snapshot_root(table_dir)}/upto={upto}"
    resolved.write.mode("overwrite").parquet(f"{path}/rows")
    resolved.sparkSession.createDataFrame([], "committed int").write.mode("overwrite").parquet(
        f"{path}/_committed"
    )


def compact_keyed(spark: SparkSession, table_dir: str, schema, keys: list[str]) -> int | None:
    """Snapshot a keyed change table up to its latest batch; returns that batch."""
    changes = read_changes(spark, table_dir, schema)
    upto = changes.agg(F.max("batch")).first()[0]
    if upto is None or upto == committed_snapshot(spark, table_dir):
        return upto
    resolved = latest_by_key(changes.where(F.col("batch") <= upto), keys, keep_batch=True)
    write_snapshot(resolved, table_dir, upto)
    return upto
