"""Byte strings that the corpus holds more than once, by difference-cover suffix sorting.

A byte is repeated when a string of LENGTH bytes around it also starts at some
other place. Sorting all suffixes would tell, but there are as many as bytes.

A difference cover D modulo V has this property: for any two places p and q
there is a shift below V that takes both to places whose remainders are in D.
So if LENGTH bytes at p and q are equal, some pair of cover suffixes agrees on
LENGTH - V + 1 bytes. That gives two rounds of blockwise sorting:

1. Only the cover suffixes are sorted, a sixteenth of all, told apart by a
   fingerprint of their first bytes. Those that share it with another one are
   the long ties.
2. A suffix can tie for LENGTH bytes only if it starts less than V bytes
   before such a cover suffix. These are sorted by a fingerprint of LENGTH
   bytes, and the ties are the repeated strings.

Each sort is cut into buckets by fingerprint, and a task sorts one bucket at a
time. Texts send each fingerprint once per block of texts, so a passage that a
third of all documents share doesn't pile up in its bucket. Exact copies of a
text are settled first; one of them takes part in the sorting.

Fingerprints have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.exact_dedup import mark_copies
from courtside.llm.words import mix, powers
from courtside.operators.joins import attach_per_key
from courtside.workspace import cut_lineage

LENGTH = 400
V = 273
# A perfect difference set: every remainder but 0 is one difference of two of these.
COVER = np.array([39, 59, 78, 83, 89, 91, 118, 125, 156, 166, 178, 181, 182, 199, 227, 236, 250])
SAMPLE = LENGTH - V + 1
# Texts that send their fingerprints together, in bytes, and text bytes per bucket.
BLOCK_BYTES = 3 << 20
BUCKET_BYTES = 16 << 20
# Places of cover suffixes are rounded down to multiples of this.
GRAIN = 64
# Text bytes whose fingerprints are worked out at once; each takes some 50 bytes of memory.
SLICE_BYTES = 1 << 18

_VALUES = np.random.default_rng(1618).integers(1, 1 << 63, 256, dtype=np.uint64)


def fingerprints(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Of the ``length`` bytes from each of ``starts`` (ascending)."""
    found = np.empty(len(starts), np.uint64)
    begins = range(0, len(data), SLICE_BYTES)
    edges = np.searchsorted(starts, [*begins, len(data)]).tolist()
    for begin, a, b in zip(begins, edges, edges[1:]):
        if a == b:
            continue
        part = data[begin : begin + SLICE_BYTES + length]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[:-1], out=sums[1:])
        own = starts[a:b] - begin
        found[a:b] = mix((sums[own + length] - sums[own]) * down[own])
    return found


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: sorted or small numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(planes: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.frombuffer(planes, np.uint8).reshape(width, -1).T.copy().view(dtype).ravel()


def _cells(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """The runs of sorted ``hashes`` that belong to one bucket: bucket, start, end."""
    if not len(hashes):
        return
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(hashes)], strict=True):
        yield int(bucket[start]), start, end


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows one at a time, so that a batch of long values isn't held twice."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in batch.columns)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list[tuple]]:
    """Rows of ``width`` columns, the last a text in UTF-8, some million bytes at a time."""
    held, size = [], 0
    for row in _rows(batches):
        held.append(row[:width])
        size += len(row[width - 1])
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )


def _tied(sorted_hashes: np.ndarray) -> np.ndarray:
    same = sorted_hashes[1:] == sorted_hashes[:-1]
    return np.concatenate((same, [False])) | np.concatenate(([False], same))


_CELL = pa.schema(
    [("bucket", pa.int64()), ("hashes", pa.binary()), ("texts", pa.binary()), ("places", pa.binary())]
)
_TIES = pa.schema([("number", pa.int64()), ("places", pa.binary())])


def _ties_by_text(texts: np.ndarray, places: np.ndarray) -> list[tuple[int, bytes]]:
    if not len(texts):
        return []
    order = np.argsort(texts, kind="stable")
    texts, places = texts[order], places[order]
    starts = np.flatnonzero(np.diff(texts, prepend=-1))
    return [
        (int(texts[a]), np.unique(places[a:b]).tobytes())
        for a, b in zip(starts, [*starts[1:], len(texts)], strict=True)
    ]


def tied_cover_suffixes(texts: DataFrame, buckets: int) -> DataFrame:
    """number and places (rounded) of the texts' cover suffixes that start like another one."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, 2):
            data = np.frombuffer(b"".join(t for _, t in rows), np.uint8)
            longest = max(len(t) for _, t in rows)
            cover = (np.arange(0, longest, V)[:, None] + COVER).ravel()
            own = [cover[: np.searchsorted(cover, len(t) - SAMPLE, "right")] for _, t in rows]
            counts = [len(o) for o in own]
            begins = np.cumsum([0, *(len(t) for _, t in rows[:-1])])
            places = np.concatenate(own)
            hashes = fingerprints(data, places + np.repeat(begins, counts), SAMPLE)
            numbers = np.repeat(np.array([n for n, _ in rows], np.int64), counts)
            places = (places // GRAIN).astype(np.uint32)
            order = np.argsort(hashes)
            hashes, numbers, places = hashes[order], numbers[order], places[order]
            # Ties inside the block are known already; their bucket needs one of each.
            known = _tied(hashes)
            found = [(-1 - n, None, None, p) for n, p in _ties_by_text(numbers[known], places[known])]
            first = np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(hashes)]
            hashes, numbers, places = hashes[first], numbers[first], places[first]
            for bucket, a, b in _cells(hashes, buckets):
                found.append((bucket, *map(_planes, (hashes[a:b], numbers[a:b], places[a:b]))))
            yield _batch(found, _CELL)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, cells in groupby(_rows(batches), key=lambda r: r[0]):
            if bucket < 0:
                yield _batch([(-1 - bucket, c[3]) for c in cells], _TIES)
                continue
            parts = [(_values(h, np.uint64), _values(t, np.int64), _values(p, np.uint32)) for _, h, t, p in cells]
            hashes, numbers, places = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(hashes)
            tied = order[_tied(hashes[order])]
            yield _batch(_ties_by_text(numbers[tied], places[tied]), _TIES)

    return (
        texts.mapInArrow(sample, "bucket long, hashes binary, texts binary, places binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort, "number long, places binary")
    )


class Block:
    """Some texts and the suffixes in them that can tie for LENGTH bytes."""

    def __init__(self, data: bytes, sizes: bytes, near: bytes):
        self.data = np.frombuffer(data, np.uint8)
        self.sizes = np.frombuffer(sizes, np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.starts = np.flatnonzero(np.unpackbits(np.frombuffer(near, np.uint8), count=len(self.data)))
        hashes = fingerprints(self.data, self.starts, LENGTH)
        self.hashes, self.which, self.counts = np.unique(hashes, return_inverse=True, return_counts=True)

    def spans(self, tied: np.ndarray) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
        """Each text's bytes and repeated spans; ``tied`` tells which of ``hashes`` other blocks have."""
        starts = self.starts[(tied | (self.counts > 1))[self.which]]
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + LENGTH, -1)
        covered = np.cumsum(change[:-1]) > 0
        for begin, size in zip(self.begins.tolist(), self.sizes.tolist(), strict=True):
            inside = np.concatenate(([0], covered[begin : begin + size].view(np.int8), [0]))
            edges = np.flatnonzero(np.diff(inside)).tolist()
            yield self.data[begin : begin + size].tobytes(), list(zip(edges[::2], edges[1::2], strict=True))


_BLOCK = pa.schema(
    [("block", pa.int64()), *((n, pa.binary()) for n in ("numbers", "sizes", "near", "data"))]
)
_HASHES = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary())])
_FLAGS = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("flags", pa.binary())])
_SPANS = pa.schema(
    [
        ("number", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept_sha256", pa.string()),
    ]
)


def tied_suffixes(texts: DataFrame, buckets: int) -> DataFrame:
    """number, spans and kept_sha256 of ``texts`` (number, places of tied cover suffixes, text)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows in _blocks(batches, 3):
            near = []
            for _, places, text in rows:
                change = np.zeros(len(text) + 1, np.int32)
                at = np.unique(np.concatenate([np.frombuffer(p, np.uint32) for p in places])).astype(np.int64)
                # A tie reaches a cover suffix within V - 1 bytes of its start.
                np.add.at(change, np.maximum(at * GRAIN - V + 1, 0), 1)
                np.add.at(change, np.minimum((at + 1) * GRAIN, len(text)), -1)
                can = np.cumsum(change[:-1]) > 0
                can[len(text) - LENGTH + 1 :] = False
                near.append(can)
            numbers = np.array([r[0] for r in rows], np.int64)
            sizes = np.array([len(r[2]) for r in rows], np.int64)
            bits = np.packbits(np.concatenate(near))
            yield _batch(
                [(block, numbers.tobytes(), sizes.tobytes(), bits.tobytes(), b"".join(r[2] for r in rows))],
                _BLOCK,
            )
            block += 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, sizes, near, data in _rows(batches):
            hashes = Block(data, sizes, near).hashes
            cells = [(k, number, _planes(hashes[a:b])) for k, a, b in _cells(hashes, buckets)]
            yield _batch(cells, _HASHES)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, group in groupby(_rows(batches), key=lambda r: r[0]):
            cells = [(block, _values(h, np.uint64)) for _, block, h in group]
            hashes = np.concatenate([h for _, h in cells])
            order = np.argsort(hashes)
            tied = np.zeros(len(hashes), bool)
            tied[order[_tied(hashes[order])]] = True
            parts = np.split(tied, np.cumsum([len(h) for _, h in cells])[:-1])
            yield _batch(
                [(b, bucket, np.packbits(t).tobytes()) for (b, _), t in zip(cells, parts, strict=True)],
                _FLAGS,
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, sizes, near, data, found in _rows(batches):
            block = Block(data, sizes, near)
            flags = {f["bucket"]: f["flags"] for f in found or []}
            tied = np.zeros(len(block.hashes), bool)
            for bucket, a, b in _cells(block.hashes, buckets):
                tied[a:b] = np.unpackbits(np.frombuffer(flags[bucket], np.uint8), count=b - a)
            out = []
            numbers = np.frombuffer(numbers, np.int64).tolist()
            for number, (text, spans) in zip(numbers, block.spans(tied), strict=True):
                kept, at = hashlib.sha256(), 0
                for start, end in spans:
                    kept.update(text[at:start])
                    at = end
                kept.update(text[at:])
                out.append((number, [{"start": a, "end": b} for a, b in spans], kept.hexdigest()))
            yield _batch(out, _SPANS)

    blocks = cut_lineage(
        texts.select("number", "places", "data").mapInArrow(
            pack, "block long, numbers binary, sizes binary, near binary, data binary"
        )
    )
    flags = (
        blocks.mapInArrow(send, "bucket long, block long, hashes binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort, "block long, bucket long, flags binary")
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "flags")).alias("found"))
    )
    return blocks.join(flags, "block", "left").drop("block").mapInArrow(
        cut, "number long, spans array<struct<start:long,end:long>>, kept_sha256 string"
    )


def _without(data: Column, spans: Column) -> Column:
    """``data`` (bytes) without ``spans``."""
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(data).cast("long")))
    pieces = F.zip_with(
        starts, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")
    )
    # Spark joins the bytes of strings without looking at them.
    return F.array_join(pieces, "").cast("binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The repeated bytes of every row of ``docs``, its text taken as UTF-8.

    Columns: doc_id, n_bytes, spans (maximal runs of repeated bytes, start and
    end, ascending), kept_sha256 (of the other bytes joined together) and kept_text
    (those bytes as text; a character cut in two becomes U+FFFD). Every copy of a
    repeated string counts, the first one too; copies in one document may overlap.
    A null text is empty and has no spans.
    """
    marks = cut_lineage(mark_copies(docs).withColumn("number", F.monotonically_increasing_id()))

    def keyed(digest: Column) -> Column:
        return F.concat_ws("/", digest, F.col("doc_id").cast("string")).alias("key")

    one_each = marks.where("kept").select(keyed(F.col("text_sha256")), "number")
    data = F.coalesce("text", F.lit("")).cast("binary").alias("data")
    texts = docs.select("doc_id", data).select("doc_id", "data", keyed(F.sha2("data", 256)))
    sorted_texts = attach_per_key(
        texts.where(F.octet_length("data") >= LENGTH).select("key", "data"), one_each, ["key"]
    ).select("number", "data")
    total = marks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    buckets = max(1, total // BUCKET_BYTES)
    ties = cut_lineage(
        tied_cover_suffixes(sorted_texts, buckets)
        .groupBy("number")
        .agg(F.collect_list("places").alias("places"))
    )
    near = attach_per_key(sorted_texts, ties.select("number"), ["number"], how="left_semi")
    found = tied_suffixes(near.join(ties, "number"), buckets).dropDuplicates(["number"])
    copied = (F.col("group_size") > 1) & (F.col("n_bytes") >= LENGTH)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    # Rows stored twice share a key; texts without spans stay as they are.
    cut = (
        attach_per_key(marks, found, ["number"], how="left")
        .select(
            keyed(F.col("text_sha256")),
            F.when(copied, everything).otherwise(F.col("spans")).alias("spans"),
            F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
        )
        .where(F.size("spans") > 0)
        .dropDuplicates(["key"])
    )
    changed = F.col("spans").isNotNull()
    return attach_per_key(texts, cut, ["key"], how="left").select(
        "doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"),
        F.coalesce("kept_sha256", F.sha2("data", 256)).alias("kept_sha256"),
        F.make_valid_utf8(
            F.when(changed, _without(F.col("data"), F.col("spans"))).otherwise(F.col("data")).cast("string")
        ).alias("kept_text"),
    )
