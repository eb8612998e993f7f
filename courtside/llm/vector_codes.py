"""Vector compression by product quantisation with exact integer arithmetic.

Components become integers, each vector is cut into equal parts, and every part
is replaced by the number of the nearest entry in the codebook of its position.
All distances are exact, so a run on any number of machines gives the same codes.

The nearest entry follows from dot products, which floating-point matrix
multiplication computes fastest but rounds beyond 2**53. So integers are broken
into limbs small enough that no sum of limb products reaches 2**53; each pair of
limbs takes one multiplication, and the results are put together as 64-bit
integers. Intermediate sums may wrap around: the distances themselves do not.

Only codebooks pass through Spark's driver, ``parts * entries`` short vectors.
Tasks send one partial sum per codebook entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.joins import attach_per_key
from courtside.workspace import cut_lineage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components are counted in steps of 1 / SCALE.
SCALE = 256
# Vectors handled at a time, which bounds the memory for their distances.
BLOCK = 2_048


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as float64 limbs, lowest first: x = sum of limb k * 2**(k * bits)."""
    found = []
    while x.size and max(int(x.max()), -int(x.min())) > 1 << bits:
        found.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*found, x.astype(np.float64)]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right`` of int64 arrays, modulo 2**64."""
    bits = (53 - math.ceil(math.log2(max(2, left.shape[-1])))) // 2
    total = np.zeros((*left.shape[:-1], right.shape[-1]), np.int64)
    lower = _limbs(right, bits)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(lower):
            if (i + j) * bits < 64:
                total += (a @ b).astype(np.int64) << ((i + j) * bits)
    return total


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (ties: the lower one) and its squared distance.

    ``vectors`` has the shape (part, vector, component), ``books`` (part, entry,
    component); both results have the shape (part, vector).
    """
    distance = dot_products(vectors, books.transpose(0, 2, 1))
    distance *= -2
    distance += (vectors * vectors).sum(2)[:, :, None]
    distance += (books * books).sum(2)[:, None, :]
    index = distance.argmin(2)
    return index, np.take_along_axis(distance, index[:, :, None], 2)[:, :, 0]


def _integers(values: np.ndarray, parts: int, length: int) -> np.ndarray:
    """Vectors laid end to end as integers of the shape (part, vector, component)."""
    scaled = np.floor(values.astype(np.float64) * SCALE)
    # Below this, the squared distances of a whole vector add up to less than 2**63.
    if scaled.size and np.abs(scaled).max() > math.isqrt((1 << 61) // length):
        raise ValueError("a component is too large for exact distances in 64 bits")
    return scaled.astype(np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)


def usable_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """vec_id, embedding and label of rows whose vector is complete and finite.

    Vectors of another length than ``length``, if given, are left out too.
    """
    bad = F.exists(
        "embedding",
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))),
    )
    right_length = F.size("embedding") == length if length else F.size("embedding") > 0
    return vectors.select("vec_id", "embedding", "label").where(
        F.col("embedding").isNotNull() & right_length & ~bad
    )


def _blocks(batch: pa.RecordBatch, parts: int, length: int) -> Iterator[tuple[int, np.ndarray]]:
    column = batch.column(batch.schema.get_field_index("embedding"))
    for start in range(0, batch.num_rows, BLOCK):
        values = column.slice(start, BLOCK).flatten().to_numpy(zero_copy_only=False)
        yield start, _integers(values, parts, length)


def fit_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks of the shape (part, entry, component).

    They start as the vectors with the smallest vec_id (then the smallest
    components; a null vec_id comes last). Each round moves every entry to the
    rounded-down mean of the parts nearest to it; entries without any stay. With
    fewer vectors than ``entries`` there are fewer entries, and none without any
    vector. The first vector sets the length, which ``parts`` must divide.
    """
    usable = usable_vectors(vectors)
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = usable.select("vec_id", "embedding").orderBy(*order).limit(1).collect()
    if not first:
        return np.empty((parts, 0, 1), np.int64)
    length = len(first[0].embedding)
    if length % parts:
        raise ValueError(f"vectors of {length} components do not divide into {parts} parts")
    usable = usable_vectors(vectors, length)
    start = usable.select("vec_id", "embedding").orderBy(*order).limit(entries).collect()
    books = _integers(np.array([r.embedding for r in start]), parts, length).copy()
    size = books.shape[1]

    for _ in range(rounds):

        def partial_sums(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts * size, length // parts), np.int64)
            counts = np.zeros(parts * size, np.int64)
            for batch in batches:
                for _, block in _blocks(batch, parts, length):
                    cells = (nearest(block, books)[0] + np.arange(parts)[:, None] * size).ravel()
                    np.add.at(sums, cells, block.reshape(len(cells), -1))
                    counts += np.bincount(cells, minlength=parts * size)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {
                    "cell": pa.array(used, pa.int32()),
                    "members": pa.array(counts[used], pa.int64()),
                    "sums": pa.array(list(sums[used]), pa.list_(pa.int64())),
                }
            )

        partial = usable.select("embedding").mapInArrow(
            partial_sums, "cell int, members long, sums array<long>"
        )
        exact = F.sum(F.col("value").cast("decimal(38,0)")).alias("total")
        moved = (
            partial.select("cell", "members", F.posexplode("sums").alias("place", "value"))
            .groupBy("cell", "place")
            .agg(exact, F.sum("members").alias("members"))
        )
        books = books.copy()
        for r in moved.collect():
            books[r.cell // size, r.cell % size, r.place] = int(r.total) // r.members
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code and error of every usable vector.

    ``code`` holds two hex digits per part (more if a codebook has over 256
    entries), ``error`` the squared distances summed over the parts.
    """
    parts, size, width = books.shape
    digits = max(2, len(f"{max(0, size - 1):x}"))
    names = np.array([f"{k:0{digits}x}" for k in range(size)], object)
    length = parts * width

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for _, block in _blocks(batch, parts, length):
                index, distance = nearest(block, books)
                codes += ["".join(row) for row in names[index].T]
                errors.append(distance.sum(0))
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id"),
                    "label": batch.column("label"),
                    "code": pa.array(codes, pa.string()),
                    "error": pa.array(np.concatenate(errors) if errors else [], pa.int64()),
                }
            )

    usable = usable_vectors(vectors, length) if size else usable_vectors(vectors).limit(0)
    types = dict(usable.dtypes)
    return usable.select("vec_id", "embedding", "label").mapInArrow(
        coded, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"
    )


def compress_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``encode`` with ``label_error``, the error summed over all rows of the same label.

    Null labels count as one. Rows stored twice are coded twice. Other columns
    than vec_id, embedding and label are not read.
    """
    coded = cut_lineage(encode(vectors, books)).withColumn("unlabelled", F.col("label").isNull())
    keyed = coded.withColumn("key", F.coalesce("label", F.lit(0).cast(dict(coded.dtypes)["label"])))
    per_label = keyed.groupBy("key", "unlabelled").agg(F.sum("error").alias("label_error"))
    return attach_per_key(keyed, per_label, ["key", "unlabelled"]).drop("key", "unlabelled")
