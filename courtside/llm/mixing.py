"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order that depends only
on their ids. A document's virtual time is the number of its source's words
sent before its middle, divided by the source's target: sources with larger
targets advance faster. All documents are then sorted by virtual time and cut
where the total budget is used up, so every source stops within about half a
document of its target. A source whose target exceeds its size is sent a
second time after the first pass; targets never exceed twice the size.

Both running totals use range partitioning, so a source with a third of all
documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.columns import WORD, free_name, text_or_empty
from courtside.llm.prefix_sums import running_total
from courtside.operators.joins import attach_per_key
from courtside.workspace import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
PASSES = 2


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET
) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source (source, source_size). Sources in code
    point order, null last, get ``weights`` in turn and share ``budget`` times
    all words. A target stops at PASSES times its source's size; what is cut
    off is shared again by weight among the others. That fixed point is
    min(limit, level * weight) for one common level, read off the sources in
    order of limit / weight. Adds: place (0, 1, ...), before (words of earlier
    sources), target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = by_name.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.select(
        "*",
        (F.row_number().over(by_name) - 1).alias("place"),
        F.coalesce(F.sum("source_size").over(earlier), F.lit(0)).alias("before"),
    ).select(
        "*",
        F.get(turn, F.col("place") % len(weights)).alias("weight"),
        (F.col("source_size") * float(PASSES)).alias("limit"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    less = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * float(budget)
        - F.coalesce(F.sum("limit").over(less), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    levelled = ranked.withColumn("level", level)
    common = F.min(
        F.when(
            F.col("level") * F.col("weight") <= F.col("limit"),
            F.struct(F.col("limit") / F.col("weight"), "place", "level"),
        )
    ).over(everything)
    share = F.coalesce(common.getField("level") * F.col("weight"), F.col("limit"))
    return levelled.select(
        "source", "source_size", "place", "before", F.least("limit", share).alias("target")
    )


def mix_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, seed: int = 7
) -> DataFrame:
    """One row per row of ``docs``: how many words the mix takes from it.

    Columns: doc_id, size, source_size, target (its source's), taken (words,
    repeats counted: 0, 1 or 2 times the size). A null text has size 0 and a
    null source is a source of its own. The order depends on doc_id and size
    alone, so every run gives the same mix. An empty table gives no rows.
    """
    sized = cut_lineage(
        docs.select(
            "doc_id",
            F.col("source").isNull().alias("unnamed"),
            F.coalesce("source", F.lit("")).alias("name"),
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    sources = (
        sized.groupBy("unnamed", "name")
        .agg(F.sum("size").alias("source_size"))
        .select(F.when(~F.col("unnamed"), F.col("name")).alias("source"), "source_size")
    )
    targets = source_targets(sources, weights, budget).select(
        F.col("source").isNull().alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"),
        "source_size", "place", "before", "target",
    )
    queued = running_total(
        attach_per_key(sized, targets, ["unnamed", "name"]),
        [F.col("place"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")],
        "size",
        "sent",
    )
    middle = F.col("sent") - F.col("before") - F.col("size") / 2
    times = [
        F.when(F.col("size") > 0, (middle + F.col("source_size") * n) / F.col("target"))
        for n in range(PASSES)
    ]
    queued = queued.withColumn("times", F.array(*times))
    copies = queued.where("size > 0").select(
        "size", "doc_id", F.explode("times").alias("time")
    )
    served = running_total(
        copies, [F.col("time"), F.col("doc_id"), F.col("size")], "size", "served"
    )
    words = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # The budget runs out inside one document: it is sent when its middle is.
    cut = (
        served.where(F.col("served") - F.col("size") / 2 <= float(words) * budget)
        .agg(F.coalesce(F.max("time"), F.lit(0.0)))
        .first()[0]
    )
    sent_times = F.size(F.filter("times", lambda t: t <= F.lit(cut)))
    return queued.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.col("size") * sent_times).otherwise(0).cast("long").alias("taken"),
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, seed: int = 7
) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it (0 to 2 times).

    Columns are unchanged. Rows that share a doc_id are repeated alike, as
    often as the one taken most.
    """
    key, times = free_name(docs, "_mix_key"), free_name(docs, "_mix_times")
    taken = (
        mix_plan(docs, weights, budget, seed)
        .where("taken > 0")
        .groupBy(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(key))
        .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias(times))
    )
    return (
        docs.withColumn(key, F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
        .join(taken, key)
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
