"""Joining rows to a table of one row per key when a key can be hot.

Attaching a per-key value (a player's games played, say) to every row of a
big table keyed by that same column puts all rows of a hot key into one
task of a sort-merge join, and adaptive execution cannot split it when the
per-key side comes straight out of an aggregate on the key. So:

* when the per-key table is small (its rows and bytes are measured first), it
  is broadcast and the big side is not shuffled at all;
* otherwise a frequent-items sketch names the keys that may hold many rows.
  Their per-key rows, a bounded number of bounded size, are broadcast, and the
  rows of these keys stay where they are. All other rows take an ordinary join.

Which way a row goes depends on its key alone. A task that is run again after a
lost executor therefore sends every row the same way, in whatever order it reads
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.workspace import cut_lineage

# Largest per-key table that is broadcast.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20
# Keys the sketch may name, and counters that it keeps per task. A key with more
# than 2 / COUNTERS of the rows is always among them.
FREQUENT = 1_000
COUNTERS = 8_192


def _bytes(value: Column, kind: T.DataType) -> Column:
    """About how much memory ``value`` takes."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
    if isinstance(kind, T.ArrayType):
        inner = F.aggregate(value, F.lit(0).cast("long"), lambda n, x: n + _bytes(x, kind.elementType))
        return F.coalesce(inner, F.lit(0)) + 8
    if isinstance(kind, T.StructType):
        return sum((_bytes(value[f.name], f.dataType) for f in kind), F.lit(8).cast("long"))
    if isinstance(kind, T.MapType):
        pairs = T.ArrayType(kind.keyType), T.ArrayType(kind.valueType)
        return _bytes(F.map_keys(value), pairs[0]) + _bytes(F.map_values(value), pairs[1])
    return F.lit(8).cast("long")


def row_bytes(df: DataFrame) -> Column:
    """About how much memory a row of ``df`` takes."""
    return sum((_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema), F.lit(16).cast("long"))


def attach_per_key(
    big: DataFrame,
    per_key: DataFrame,
    keys: list[str],
    broadcast_rows: int = BROADCAST_ROWS,
    how: str = "inner",
    read_once: bool = False,
) -> DataFrame:
    """Join ``big`` with ``per_key`` (unique on ``keys``) on ``keys``.

    ``how`` is one of inner, left, left_semi and left_anti: each big row meets at
    most one per-key row. ``big`` is read once if ``per_key`` is broadcast (up to
    ``broadcast_rows`` rows and BROADCAST_BYTES), otherwise three times, the first
    time only its keys. With ``read_once``, for a ``big`` that is costly to make, it
    never is read again: all of it takes an ordinary join, where Spark splits a
    frequent key, since ``per_key`` is stored by then and not fresh from an aggregate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    # Materialised once: the size check and the join then read the small
    # stored table instead of recomputing it from its (large) source.
    per_key = cut_lineage(per_key)
    rows, size = per_key.agg(F.count(F.lit(1)), F.sum(row_bytes(per_key))).first()
    if rows <= broadcast_rows and (size or 0) <= BROADCAST_BYTES:
        return big.join(F.broadcast(per_key), keys, how)
    if read_once:
        return big.join(per_key, keys, how)

    # Both sides must hash the same types.
    kinds = {f.name: f.dataType for f in per_key.schema}
    digest = F.xxhash64(*(F.col(k).cast(kinds[k]) for k in keys))
    sketch = big.select(digest.alias("key")).agg(F.expr(f"approx_top_k(key, {FREQUENT}, {COUNTERS})"))
    named = {found["item"] for found in sketch.first()[0] or []}
    # A very wide per-key row is not broadcast, even for a frequent key.
    wide = per_key.where(digest.isin(*named) & (row_bytes(per_key) > BROADCAST_BYTES // FREQUENT))
    named -= {r[0] for r in wide.select(digest).collect()}
    frequent = digest.isin(*named)
    return big.where(frequent).join(F.broadcast(per_key.where(frequent)), keys, how).unionByName(
        big.where(~frequent).join(per_key.where(~frequent), keys, how)
    )
