"""Near-duplicate documents: MinHash banding, exact checks, connected components.

1. Every document becomes its set of word shingles and ROWS * BANDS minima of
   universal hashes of that set. Documents with equal sets are one node.
2. Nodes that agree on all minima of a band are candidates. A band's bucket
   gives one edge from each member to its smallest one, never all pairs, and
   the components of these edges are the neighbourhoods to look into.
3. Inside a neighbourhood the full sets are compared. Large ones are split
   into blocks, and each pair of blocks is a separate small group, so no task
   ever holds more than two blocks. A group returns a spanning star for every
   set of linked nodes rather than the links themselves.
4. The components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import free_name
from courtside.llm.components import connected_components
from courtside.llm.words import slices, windows, word_hashes
from courtside.operators.joins import attach_per_key
from courtside.workspace import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 80
# A pair at similarity s shares a band with probability 1 - (1 - s**ROWS)**BANDS:
# 0.99998 at 0.8 and more than 0.999999 at 0.85.
ROWS = 6
BANDS = 36
# Nodes of a neighbourhood that are compared with each other in one group.
BLOCK = 256

_draw = np.random.default_rng(31337)
_A = _draw.integers(0, 1 << 31, ROWS * BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _draw.integers(0, 1 << 32, ROWS * BANDS, dtype=np.uint32)


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``n`` lower-cased words, as sorted hashes.

    A text with fewer words has one shingle, all of it; one without words has none.
    """
    for part in slices(texts):
        words, bounds = word_hashes(part, lower=True)
        runs = windows(words, n)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= n:
                yield np.unique(runs[start : end - n + 1])
            else:
                yield windows(words[start:end], end - start) if end > start else runs[:0]


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over a set's shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_A), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        values = _A[:, None] * short[None, at : at + 2048]
        values += _B[:, None]
        np.minimum(least, values.min(1), out=least)
    return least


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and bands of every row."""
    weights = np.random.default_rng(99).integers(0, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(
        2
    ) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for s in shingle_sets(batch.column(1).to_pylist(), shingle_words):
                sizes.append(len(s))
                rotated = (s * np.uint64(0xD6E8FEB86659FD93)) ^ (s >> np.uint64(17))
                keys.append(s.sum(dtype=np.uint64).tobytes() + rotated.sum(dtype=np.uint64).tobytes())
                least = _minima(s).reshape(BANDS, ROWS).astype(np.uint64)
                bands.append(((least + np.uint64(1)) * weights).sum(1, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    )


def _linked(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Edges that connect just the nodes that links of enough similarity connect."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    common = np.zeros((len(sets), len(sets)))
    if len(column):
        order = np.argsort(column, kind="stable")
        owner = owner[order]
        column = np.cumsum(np.diff(column[order], prepend=column[order[0]]) != 0)
        for at in range(0, int(column[-1]) + 1, 4096):
            low, high = np.searchsorted(column, (at, at + 4096))
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[low:high], column[low:high] - at] = 1
            common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    link = 100 * common >= percent * union
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(link, label[None, :], len(sets)).min(1)
        if (lower == label).all():
            break
        label = lower
    for k, root in enumerate(label.tolist()):
        if k != root:
            yield int(nodes[k]), int(nodes[root])


def confirmed_links(
    docs: DataFrame, near: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Edges u, v between nodes of one neighbourhood whose full sets are similar enough.

    ``near`` has node and component. ``docs`` gives the texts of the nodes.
    """
    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = attach_per_key(near, sizes, ["component"]).select(
        F.col("node").alias("doc_id"),
        "component",
        blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"),
    )
    texts = attach_per_key(docs.select(F.col("doc_id").cast("long"), "text"), placed, ["doc_id"])

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "component", "blocks", "block")),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                names=["node", "component", "blocks", "block", "shingles"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            members = list(group)
            if len(members) > 1:
                sets = [np.frombuffer(r[4], np.uint64) for r in members]
                found += _linked(np.array([r[3] for r in members]), sets, percent)
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist([{"u": u, "v": v} for u, v in found], _EDGE)
                found = []
        yield pa.RecordBatch.from_pylist([{"u": u, "v": v} for u, v in found], _EDGE)

    block, other = F.col("block"), F.col("other")
    return (
        texts.mapInArrow(
            to_sets, "node long, component long, blocks int, block int, shingles binary"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component",
            F.least(block, other).alias("low"),
            F.greatest(block, other).alias("high"),
            "node",
            "shingles",
        )
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high", "node")
        .mapInArrow(compare, "u long, v long")
    )


_EDGE = pa.schema([("u", pa.int64()), ("v", pa.int64())])


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY
) -> DataFrame:
    """The group of near duplicates of every row of ``docs``.

    Columns: doc_id, n_shingles, component_id (smallest doc_id that links of
    at least ``percent`` % Jaccard similarity reach), kept (that document).
    Texts without words, null ones too, link with nothing. Rows that share a
    doc_id count as one document; rows with a null doc_id are kept, unlinked,
    with a null component_id.
    """
    signed = cut_lineage(signatures(docs, shingle_words))
    with_words = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = with_words.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")
    )
    nodes = cut_lineage(nodes)
    banded = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = (
        banded.groupBy("band", "value")
        .agg(F.min("node").alias("least"), F.max("node").alias("most"))
        .where("least < most")
        .select("band", "value", "least")
    )
    candidates = attach_per_key(banded, buckets, ["band", "value"]).select(
        F.col("node").alias("u"), F.col("least").alias("v")
    )
    near = connected_components(candidates)
    links = confirmed_links(docs, near, shingle_words, percent)
    same_set = attach_per_key(
        with_words.select("doc_id", "set_key"), nodes.select("set_key", "node"), ["set_key"]
    ).select(F.col("doc_id").alias("u"), F.col("node").alias("v"))
    groups = connected_components(links.union(same_set)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("component_id")
    )
    groups = groups.where("doc_id <> component_id")
    component = F.coalesce("component_id", "doc_id")
    return attach_per_key(signed.select("doc_id", "n_shingles"), groups, ["doc_id"], how="left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component.isNull() | (component == F.col("doc_id"))).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged."""
    key = free_name(docs, "_near_key")
    dropped = (
        near_duplicates(docs, shingle_words, percent)
        .where(~F.col("kept"))
        .select(F.col("doc_id").alias(key))
        .distinct()
    )
    return attach_per_key(
        docs.withColumn(key, F.col("doc_id").cast("long")), dropped, [key], how="left_anti"
    ).drop(key)
