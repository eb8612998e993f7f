"""Root-to-leaf paths of reply trees by iterative self-joins.

Every message names the one it answers. Joining that link table with itself
doubles the distance each link spans, so a thread of n messages takes about
log2(n) rounds instead of n. A tree of k messages needs no round that spans more
than k of them and leaves the joins early, so few very long threads cost little.
Only ids and scores take part; message texts never do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.workspace import fresh_folder


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared folder, which also packs ids well."""
    path = fresh_folder(df.sparkSession, "reply-trees")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _linked(links: DataFrame, ends: DataFrame, how: str) -> DataFrame:
    """``links`` with the row of ``ends`` that ``up`` names in the same tree."""
    renamed = ends.select(*(F.col(c).alias(f"end_{c}") for c in ends.columns))
    same_tree = F.col("tree_id").eqNullSafe(F.col("end_tree_id"))
    return links.join(renamed, same_tree & (F.col("up") == F.col("end_message_id")), how)


def _measured(links: list[DataFrame]) -> DataFrame:
    """Every message with its depth and the summed scores of its path from the root.

    ``links`` holds one table so far and gets one more per round: in table k,
    ``up`` is the message 2**k steps towards the root, if there is one.
    """
    done = []
    while True:
        now, span = links[-1], 1 << (len(links) - 1)
        done.append(now.where(F.col("size") <= span))
        waiting = now.where(F.col("size") > span)
        if waiting.where("up IS NOT NULL").isEmpty():
            done.append(waiting)
            break
        joined = _linked(waiting, waiting.select("tree_id", "message_id", "up", "depth", "total"), "left")
        links.append(
            _stored(
                joined.select(
                    "tree_id",
                    "message_id",
                    "size",
                    F.col("end_up").alias("up"),
                    (F.col("depth") + F.coalesce("end_depth", F.lit(0))).alias("depth"),
                    (F.col("total") + F.coalesce("end_total", F.lit(0.0))).alias("total"),
                )
            )
        )
    # What still points upwards in a finished tree answers itself in a circle.
    return reduce(DataFrame.unionByName, done).where("up IS NULL")


def best_paths(replies: DataFrame, branches: int | None = None) -> DataFrame:
    """tree_id, leaf, place, message_id: the messages of the chosen paths, root first.

    ``replies`` has tree_id, message_id, parent_id and score. A path ends at a
    message that nobody answers. With ``branches``, only that many paths of each
    tree are chosen: those with the highest mean score (null: 0), ties by the
    smaller leaf; otherwise all are. ``place`` counts from 1.

    A message whose parent is null or missing is a root. A message stored
    repeatedly counts once, with its smallest parent and highest score; rows
    without a message_id count as one message per tree. Messages that answer each
    other in a circle have no root and give no path. A null tree_id is a tree.
    """
    nodes = replies.groupBy("tree_id", "message_id").agg(
        F.min("parent_id").alias("up"), F.coalesce(F.max("score"), F.lit(0)).cast("double").alias("total")
    )
    tree = Window.partitionBy("tree_id")
    links = [_stored(nodes.select("*", F.lit(1).alias("depth"), F.count(F.lit(1)).over(tree).alias("size")))]
    measured = _measured(links).select("tree_id", "message_id", "size", "depth", "total")
    measured = measured.withColumn("longest", F.max("depth").over(tree))

    # A thread without branches is its only path already.
    thread = F.col("longest") == F.col("size")
    last = F.max(F.when(F.col("depth") == F.col("size"), F.col("message_id"))).over(tree)
    single = measured.where(thread).select(
        "tree_id", last.alias("leaf"), F.col("depth").alias("place"), "message_id"
    )

    answered = links[0].select("tree_id", "up").where("up IS NOT NULL").distinct()
    answered = answered.select(F.col("tree_id").alias("in_tree"), F.col("up").alias("answered"))
    leaves = measured.where(~thread).join(
        answered,
        F.col("tree_id").eqNullSafe(F.col("in_tree")) & (F.col("message_id") == F.col("answered")),
        "left_anti",
    )
    if branches is not None:
        rank = F.row_number().over(tree.orderBy(F.desc(F.col("total") / F.col("depth")), "message_id"))
        leaves = leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
    found = [
        _stored(
            leaves.select(
                "tree_id", F.col("message_id").alias("leaf"), F.col("depth").alias("place"), "message_id"
            )
        )
    ]
    # From the longest span to the shortest: every place above the leaf is a sum
    # of spans, so each message of a path is reached exactly once.
    for k in range(len(links) - 1, -1, -1):
        below = reduce(DataFrame.unionByName, found).where(F.col("place") > 1 << k)
        if below.isEmpty():
            continue
        spans = links[k].select("tree_id", "message_id", F.col("up").alias("above"))
        climbed = _linked(below.withColumn("up", F.col("message_id")), spans, "inner")
        found.append(
            _stored(
                climbed.select(
                    "tree_id", "leaf", (F.col("place") - (1 << k)).alias("place"), F.col("end_above").alias("message_id")
                )
            )
        )
    return reduce(DataFrame.unionByName, found, single)
