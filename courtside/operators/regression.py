"""Ridge regression over sparse tables too large for one machine.

The data are one row per observation with its outcome, and one row per
observation and feature with a value other than zero, such as a game and a
player with the part of it that they played. The best effects solve a system of
equations with a table of all pairs of features, which is never built: conjugate
gradients only need that table's product with a vector. For it the sparse rows are
stored once, those of an observation together, and each step sends the vector to
them, so that only sums per feature are shuffled. Vectors are tables too, one row
per feature; the caller's program only sees five sums per step.

Features are scaled by how much data each has, so that rare and frequent ones
converge together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import BROADCAST_ROWS, attach_per_key
from courtside.workspace import cut_lineage


def _by_observation(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """observation and its entries (id, x), stored one row per observation."""
    numbered = attach_per_key(entries, ids, ["feature"])
    return cut_lineage(numbered.groupBy("observation").agg(F.collect_list(F.struct("id", "x")).alias("entries")))


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id and x * fit of every entry; fit is the sum of x * value over its observation.

    Entries (observation, id, x, value) of one observation follow each other.
    """
    held = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        # The last observation may go on in the next batch.
        changes = np.flatnonzero(np.diff(columns[0]))
        done = changes[-1] + 1 if len(changes) else 0
        held = [c[done:] for c in columns]
        if done:
            yield _multiplied(*(c[:done] for c in columns))
    if held is not None and len(held[0]):
        yield _multiplied(*held)


def _multiplied(observation: np.ndarray, ids: np.ndarray, x: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    starts = np.flatnonzero(np.concatenate(([True], observation[1:] != observation[:-1])))
    fit = np.add.reduceat(x * value, starts)
    share = x * np.repeat(fit, np.diff(starts, append=len(x)))
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(share)], names=["id", "share"])


def _product(rows: DataFrame, vector: DataFrame, small: bool) -> DataFrame:
    """id, product: the sparse table's transpose times itself times ``vector`` (id, value).

    A ``small`` vector is broadcast to the stored rows, which then stay where they are.
    """
    entries = rows.select("observation", F.inline("entries"))
    if small:
        joined = entries.join(F.broadcast(vector), "id").select("observation", "id", "x", "value")
        shares = joined.mapInArrow(_shares, "id long, share double")
    else:
        fitted = entries.join(vector, "id").groupBy("observation").agg(
            F.sum(F.col("x") * F.col("value")).alias("fit"), F.collect_list(F.struct("id", "x")).alias("entries")
        )
        shares = fitted.select("fit", F.inline("entries")).select("id", (F.col("x") * F.col("fit")).alias("share"))
    return shares.groupBy("id").agg(F.sum("share").alias("product"))


def ridge_effects(
    outcomes: DataFrame,
    entries: DataFrame,
    penalty: float,
    tolerance: float = 1e-8,
    max_steps: int = 10_000,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """feature, observations, effect: the effects b that minimise, together with a level h,

        sum over observations of (outcome - h - sum of x * b)^2 + penalty * sum of b^2

    with ``penalty`` above zero, so that there is exactly one such minimum; h is
    not penalised. ``outcomes`` has observation (unique) and outcome, ``entries``
    has observation, feature and x, at most one row per pair. Observations without
    entries count for h. ``tolerance`` bounds the remaining error of the equations
    relative to the one at the start. Up to ``broadcast_rows`` features are broadcast
    in each step; with more, the entries are shuffled twice a step.
    """
    totals = outcomes.agg(F.count(F.lit(1)), F.avg("outcome")).first()
    count, mean = totals[0], float(totals[1] or 0.0)
    features = (
        entries.join(outcomes, "observation")
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.sqrt(F.sum(F.col("x") * F.col("x")) + F.lit(float(penalty))).alias("scale"),
            F.sum("x").alias("total"),
            F.sum(F.col("x") * (F.col("outcome") - F.lit(mean))).alias("target"),
        )
    )
    # r: what is left of the equations; p: direction; s and w: the equations'
    # table times p and r. ``total`` is each feature's sum over all observations.
    state = cut_lineage(
        features.select(
            F.monotonically_increasing_id().alias("id"),
            "feature",
            "observations",
            "scale",
            (F.col("total") / F.col("scale")).alias("total"),
            F.lit(0.0).alias("b"),
            (F.col("target") / F.col("scale")).alias("r"),
            F.lit(0.0).alias("p"),
            F.lit(0.0).alias("s"),
        )
    )

    small = state.count() <= broadcast_rows
    rows = _by_observation(entries, state.select("feature", "id"))

    def with_w(state: DataFrame, level: float) -> DataFrame:
        """``state`` with w; ``level`` is r's product with the totals, per observation."""
        product = _product(rows, state.select("id", (F.col("r") / F.col("scale")).alias("value")), small)
        w = (
            F.col("product") / F.col("scale")
            - F.lit(level) * F.col("total")
            + F.lit(float(penalty)) * F.col("r") / F.pow("scale", F.lit(2))
        )
        return cut_lineage(state.join(product, "id").withColumn("w", w).drop("product"))

    def dot(left: str, right: str):
        return F.coalesce(F.sum(F.col(left) * F.col(right)), F.lit(0.0))

    first = state.agg(dot("r", "r"), dot("total", "r")).first()
    start, level = math.sqrt(first[0]), first[1] / max(1, count)
    previous = step = None
    for _ in range(max_steps):
        if start == 0.0:
            break
        state = with_w(state, level)
        rr, wr, tr, tw, ts = state.agg(
            dot("r", "r"), dot("w", "r"), dot("total", "r"), dot("total", "w"), dot("total", "s")
        ).first()
        if math.sqrt(rr) <= tolerance * start:
            break
        turn = 0.0 if previous is None else rr / previous
        step = rr / (wr if previous is None else wr - turn * rr / step)
        previous = rr
        level = (tr - step * (tw + turn * ts)) / count
        p = F.col("r") + F.lit(turn) * F.col("p")
        s = F.col("w") + F.lit(turn) * F.col("s")
        state = state.select(
            "id",
            "feature",
            "observations",
            "scale",
            "total",
            (F.col("b") + F.lit(step) * p).alias("b"),
            (F.col("r") - F.lit(step) * s).alias("r"),
            p.alias("p"),
            s.alias("s"),
        )
    else:
        raise RuntimeError(f"the regression did not converge in {max_steps} steps")
    return state.select("feature", "observations", (F.col("b") / F.col("scale")).alias("effect"))
