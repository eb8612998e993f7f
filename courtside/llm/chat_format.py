"""Reply trees formatted as training conversations that can be read back.

A turn is written as ``### role: text</turn>`` on a line of its own. Where a role
or text holds one of these control strings, a backslash goes before the string's
last character, and a backslash itself is doubled. So a control string in the
output is always a mark of the template, and dropping the backslashes gives the
text back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.reply_trees import best_paths

START = "### "
ROLE_END = ": "
END = "</turn>"
# The role whose texts a model learns to write.
LEARNED = "assistant"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _escaped(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for mark in (START, ROLE_END, END):
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[:-1]}\\{mark[-1]}"))
    return text


def format_conversations(
    messages: DataFrame, replies: DataFrame, branches: int | None = None
) -> DataFrame:
    """tree_id, leaf, conversation, learned: one row for each chosen path.

    ``messages`` has tree_id, message_id, role and text, ``replies`` the links
    between them as ``best_paths`` takes them, which also says what ``branches``
    does. ``conversation`` is the formatted text and ``learned`` the spans (start
    and end in characters) of its assistant texts: the loss mask.

    A null role or text counts as empty. Rows that share a message_id are turns
    that follow each other, ordered by role and text. A tree's messages are sorted
    in one task, which holds one conversation at a time, not the tree.
    """
    paths = best_paths(replies, branches)
    # Messages and the places they take are dealt by tree together, so that the
    # texts cross the network once; both windows and the last step stay there.
    text = F.struct("role", "text")
    rows = (
        messages.select("tree_id", "message_id", text.alias("turn"), F.lit(None).alias("place"))
        .unionByName(
            paths.select("tree_id", "message_id", F.lit(None).alias("turn"), F.struct("leaf", "place").alias("place"))
        )
        .repartition("tree_id")
    )
    placed = (
        rows.withColumn("places", F.collect_list("place").over(Window.partitionBy("tree_id", "message_id")))
        .where(F.col("turn").isNotNull())
        .select("tree_id", "turn.*", F.explode("places").alias("at"))
        .select("tree_id", "at.leaf", "at.place", "role", "text")
    )
    head = F.concat(F.lit(START), _escaped(F.col("role")), F.lit(ROLE_END))
    path = Window.partitionBy("tree_id", "leaf").orderBy("place", "role", "text")
    turns = (
        placed.withColumn("head", head)
        .withColumn("body", _escaped(F.col("text")))
        .withColumn("piece", F.concat("head", "body", F.lit(f"{END}\n")))
        .withColumn("end", F.sum(F.length("piece")).over(path.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.length("piece") + F.length("head"))
    )
    ordered = F.sort_array(
        F.collect_list(
            F.struct("start", (F.col("start") + F.length("body")).alias("end"), "piece", (F.col("role") == LEARNED).alias("own"))
        )
    )
    return (
        turns.groupBy("tree_id", "leaf")
        .agg(ordered.alias("turns"))
        .select(
            "tree_id",
            "leaf",
            F.array_join("turns.piece", "").alias("conversation"),
            F.transform(
                F.filter("turns", lambda t: F.coalesce(t["own"], F.lit(False))),
                lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")),
            ).alias("learned"),
        )
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """``format_conversations`` for a table of conversations: conv_id, turn, role, text.

    Each turn answers the one before it, so every conversation is one path. Rows
    that share a turn follow each other, ordered by role and text; rows without a
    turn come last. Other columns are not read.
    """
    last = F.lit((1 << 63) - 1)
    messages = turns.select(
        F.col("conv_id").alias("tree_id"),
        F.coalesce(F.col("turn").cast("long"), last).alias("message_id"),
        "role",
        "text",
    )
    order = Window.partitionBy("tree_id").orderBy("message_id")
    replies = (
        messages.select("tree_id", "message_id")
        .distinct()
        .select("*", F.lag("message_id").over(order).alias("parent_id"), F.lit(0.0).alias("score"))
    )
    return format_conversations(messages, replies)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(conversation: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    for piece in conversation.split(f"{END}\n")[:-1]:
        role, text = piece[len(START) :].split(ROLE_END, 1)
        yield unescape(role), unescape(text)


def conversation_checksums(conversations: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, read back from their text.

    One row per row of ``format_conversations``: conv_id, n_turns, turns_sha256 (of
    role, newline, text, newline per turn), loss_chars and loss_sha256 (of the
    texts under the loss mask, one after another) and formatted_chars.
    """

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                text, turns, learned = r["conversation"], hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = 0
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in r["learned"]:
                    said = unescape(text[span["start"] : span["end"]])
                    learned.update(said.encode())
                    loss_chars += len(said)
                rows.append((n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), len(text)))
            columns = list(zip(*rows)) or [[]] * 5
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["conv_id", *names],
            )

    kind = dict(conversations.dtypes)["tree_id"]
    return conversations.select("tree_id", "conversation", "learned").mapInArrow(
        read_back,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    )
