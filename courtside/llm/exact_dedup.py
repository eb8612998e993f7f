"""Exact deduplication of documents with a heavy-hitter split.

A text copied into a third of the corpus would send a third of all rows to
one task of an ordinary shuffle. So a frequent-items sketch of the
Misra-Gries family, merged from one small summary per task, first names the
digests that may be frequent. The row that stays for each of them is then
found exactly with a partially aggregated group-by, and this table, no longer
than the sketch's answer, is broadcast: frequent copies are settled where they
are read. Only the other digests, whose groups are small, are shuffled.

Texts are equal when their SHA-256 digests are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.columns import free_name, text_or_empty
from courtside.workspace import cut_lineage

# Digests the sketch may name, and counters that it keeps per task. A digest
# held by more than 2 / COUNTERS of the rows is always among them.
FREQUENT = 1_000
COUNTERS = 8_192


def mark_copies(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs``: which document of its group stays.

    Columns: doc_id, keep_id (largest doc_id among equal texts), group_size,
    kept, text_sha256, n_bytes. A null text counts as empty. Exactly one row of every
    group is kept, also when rows are stored twice under one doc_id; a null
    doc_id loses against any other. Other columns of ``docs`` are not read.
    """
    rows = cut_lineage(
        docs.select(
            F.col("doc_id"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
            F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        ).select(
            "*",
            F.xxhash64("digest").alias("short"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    named = rows.select(
        F.explode(F.expr(f"approx_top_k(short, {frequent}, {COUNTERS})")).alias("found")
    ).select(F.col("found.item").alias("short"))
    stays = F.max(F.struct("doc_id", "row"))
    # Stored once: both branches below must see the same winners.
    winners = cut_lineage(
        rows.join(F.broadcast(named), "short", "left_semi")
        .groupBy("digest")
        .agg(stays.alias("winner"), F.count(F.lit(1)).alias("group_size"))
    )
    looked_up = rows.join(F.broadcast(winners), "digest", "left")
    settled = looked_up.where(F.col("group_size").isNotNull())
    group = Window.partitionBy("digest")
    shuffled = (
        looked_up.where(F.col("group_size").isNull())
        .withColumn("winner", stays.over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return settled.unionByName(shuffled).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "n_bytes",
    )


def drop_copies(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    key = free_name(docs, "_copy_key")
    number = free_name(docs, "_copy_number")

    def keyed(digest):
        return F.concat_ws("/", digest, F.col("doc_id").cast("string"))

    kept = (
        mark_copies(docs, frequent).where("kept").select(keyed(F.col("text_sha256")).alias(key))
    )
    # Rows stored twice under one doc_id share a key; the first of them stays.
    return (
        docs.withColumn(key, keyed(F.sha2(text_or_empty(), 256)))
        .join(kept, key, "left_semi")
        .withColumn(number, F.row_number().over(Window.partitionBy(key).orderBy(key)))
        .where(F.col(number) == 1)
        .drop(key, number)
    )
