"""Audit of how quality filters act together and in which order.

What a filter removes depends on the filters before it. The documents are read
once and counted by part and by the set of filters they fail: with five filters,
at most 32 cells per part, however many documents there are. A walk over all
subsets of filters in Gray-code order then switches one filter at a time and
keeps, for every cell, how many of its failures are switched on; documents of
cells without any survive. The survivors of every subset give the effect of
every step in every order as a difference of two subsets.
"""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import WORD, text_or_empty
from courtside.workspace import cut_lineage

# A: too short, B: repeats its words, C: too many capitals, D: holds symbols of
# markup or code, E: a copy of another document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MEASURES = ["documents", "good", "toxic"]
SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _text_failures() -> Column:
    """Bits of the filters that judge a text by itself, filter A in the lowest one."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    fails = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(bad, 1 << k).otherwise(0) for k, bad in enumerate(fails)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters, and how many are good or toxic.

    Columns: part (``lang``; null: empty), mask (bit k: the k-th of FILTERS fails),
    documents, good, toxic. A null text counts as empty. Of equal texts, the one
    with the smallest doc_id passes filter E; of rows stored twice under that
    doc_id one passes, and a null doc_id loses against any other. ``labels`` has
    doc_id, quality and toxic; a document without labels is neither good nor toxic.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    rows = cut_lineage(
        docs.select(
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
            _text_failures().alias("mask"),
        )
        .join(marks, "doc_id", "left")
        .fillna(0, ["good", "toxic"])
    )

    def counted(found: DataFrame, sign: int) -> DataFrame:
        return found.groupBy("part", "mask").agg(
            F.sum(F.lit(sign)).alias("documents"),
            F.sum(sign * F.col("good")).alias("good"),
            F.sum(sign * F.col("toxic")).alias("toxic"),
        )

    # Every document counts as a copy at first; then the first of each text is
    # moved. Both need only partial aggregates, so a frequent text costs no more.
    copies = rows.withColumn("mask", F.col("mask").bitwiseOR(F.lit(COPY)))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), "part", "mask", "good", "toxic")
    first = rows.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    moved = first.withColumn("mask", F.col("mask").bitwiseOR(F.lit(COPY)))
    cells = counted(copies, 1).unionByName(counted(moved, -1)).unionByName(counted(first, 1))
    return cells.groupBy("part", "mask").agg(*(F.sum(m).alias(m) for m in MEASURES))


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of ``counts`` (one row per cell) under every subset of filters."""
    failing = np.zeros(len(masks), np.int64)
    left = counts.sum(0)
    states = np.empty((1 << filters, counts.shape[1]), np.int64)
    states[0] = left
    active = 0
    for step in range(1, 1 << filters):
        bit = (step & -step).bit_length() - 1
        active ^= 1 << bit
        hit = masks >> bit & 1 == 1
        if active >> bit & 1:
            left = left - counts[hit & (failing == 0)].sum(0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            left = left + counts[hit & (failing == 0)].sum(0)
        states[active] = left
    return states


def _all_orders(cells: pd.DataFrame, filters: str) -> pd.DataFrame:
    n = len(filters)
    masks = cells["mask"].to_numpy(np.int64)
    counts = cells[MEASURES].to_numpy(np.int64)
    states = survivors(masks, counts, n)
    fails = [counts[masks >> k & 1 == 1, 0].sum() for k in range(n)]
    alone = [counts[masks == 1 << k, 0].sum() for k in range(n)]
    # A subset comes just before filter k in this many of all orders.
    orders = [math.factorial(k) * math.factorial(n - 1 - k) for k in range(n)]
    shares = [
        sum(
            orders[s.bit_count()] * (states[s, 0] - states[s | 1 << k, 0])
            for s in range(1 << n)
            if not s >> k & 1
        )
        for k in range(n)
    ]
    rows = []
    for order in permutations(range(n)):
        name, active = "".join(filters[k] for k in order), 0
        for step, k in enumerate(order, 1):
            removed, good, toxic = states[active] - states[active | 1 << k]
            active |= 1 << k
            rows.append(
                (name, step, states[active, 0], removed, fails[k] - removed, alone[k], good, toxic, shares[k])
            )
    found = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")[1:]])
    found.insert(0, "part", cells["part"].iloc[0])
    return found


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The effect of every step in every order of the filters, for every part.

    ``cells`` is as ``failure_cells`` returns it; without any, the result is empty.
    One row per part, ``filter_order`` (letters, applied left to right) and
    ``step`` (from 1), zeros included: documents kept after the step and removed
    by it; redundant ones, which fail its filter but went before; unique_fails,
    which fail only its filter; good_lost and toxic_lost among the removed; and
    shapley, what its filter removes summed over all orders.
    """

    def audited(part: pd.DataFrame) -> pd.DataFrame:
        return _all_orders(part, filters)

    return cells.groupBy("part").applyInPandas(audited, SCHEMA)
