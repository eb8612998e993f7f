"""Exact nearest neighbours without comparing all pairs of points.

Points are dealt into cells, boxes that hold about as many points each. A point
first meets the others of its own cell; the distance of the k-th nearest of them
bounds how far a nearer one can be. It then visits only those other cells whose
box lies within that bound, so whole groups of points are ruled out at once and
no nearer point is missed.

The boxes are cut from a bounded sample, which affects how even they are, never
the result. A task holds the points of one cell; its visitors stream past them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.workspace import cut_lineage

# Points per cell that are aimed at, and points drawn to cut the boxes.
CELL = 1_024
SAMPLE = 65_536
# Points compared with a cell at a time.
BLOCK = 512
_FOUND = "point string, neighbour string, distance double"


def _cuts(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of each cut: box b is halved into 2b + 1 (up to the value) and 2b + 2."""
    dims, values = np.zeros((1 << levels) - 1, np.int64), np.zeros((1 << levels) - 1)
    inside = {0: sample}
    for box in range(len(dims)):
        points = inside.pop(box)
        if len(points):
            dims[box] = np.ptp(points, axis=0).argmax()
            along = np.sort(points[:, dims[box]])
            below = along[along < along[-1]]
            # Never the largest value, so that points which differ are parted.
            values[box] = min(along[(len(along) - 1) // 2], below[-1] if len(below) else along[-1])
        right = points[:, dims[box]] > values[box]
        inside[2 * box + 1], inside[2 * box + 2] = points[~right], points[right]
    return dims, values


def _vectors(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _closest(points: np.ndarray, cell: np.ndarray, k: int, own: int | None = None):
    """Index and distance of the ``k`` points of ``cell`` nearest to each of ``points``.

    Equally near ones are taken in their order. With ``own``, point i is itself
    number ``own + i`` of the cell and doesn't count.
    """
    distance = np.zeros((len(points), len(cell)))
    for d in range(cell.shape[1]):
        distance += (points[:, d, None] - cell[None, :, d]) ** 2
    rows = np.arange(len(points))
    if own is not None:
        distance[rows, own + rows] = np.inf
    order, found = [], []
    for _ in range(min(k, len(cell))):
        nearest = distance.argmin(1)
        order.append(nearest)
        found.append(np.sqrt(distance[rows, nearest]))
        distance[rows, nearest] = np.inf
    return np.array(order).T, np.array(found).T


def _pairs(points: np.ndarray, names: np.ndarray, order: np.ndarray, distance: np.ndarray, within) -> pa.RecordBatch:
    keep = np.isfinite(distance) & (distance <= within)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.broadcast_to(points[:, None], order.shape)[keep], pa.string()),
            pa.array(names[order[keep]], pa.string()),
            pa.array(distance[keep], pa.float64()),
        ],
        names=["point", "neighbour", "distance"],
    )


def _names(column) -> np.ndarray:
    return np.array(column.to_pylist(), object)


def nearest_points(points: DataFrame, k: int, cell_size: int = CELL, sample: int = SAMPLE) -> DataFrame:
    """point, neighbour, distance: the ``k`` nearest other points of every point.

    ``points`` has point (unique text) and vector (equally many doubles in all
    rows, no two rows alike). Distances are Euclidean; of equally near points, the
    one with the smaller name comes first.
    """
    points = cut_lineage(points.select("point", "vector"))
    total = points.count()
    if total < 2:
        return points.sparkSession.createDataFrame([], _FOUND)
    drawn = points.select("vector").orderBy(F.xxhash64("point")).limit(sample).collect()
    drawn = np.array([r.vector for r in drawn])
    width = drawn.shape[1]
    levels = min(math.ceil(math.log2(max(1, total / cell_size))), int(math.log2(max(1, len(drawn) / 8))))
    dims, values = _cuts(drawn, levels)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, box = _vectors(batch, width), np.zeros(batch.num_rows, np.int64)
            for _ in range(levels):
                box = 2 * box + 1 + (vectors[np.arange(len(box)), dims[box]] > values[box])
            yield batch.append_column("cell", pa.array(box, pa.int64()))

    cells = cut_lineage(points.mapInArrow(placed, "point string, vector array<double>, cell long"))

    def within_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by("point")
        vectors, names = _vectors(table, width), _names(table.column("point"))
        found = []
        for at in range(0, len(names), BLOCK):
            block = vectors[at : at + BLOCK]
            order, distance = _closest(block, vectors, k, own=at)
            found.append(_pairs(names[at : at + BLOCK], names, order, distance, np.inf))
        return pa.Table.from_batches(found)

    near = cells.groupBy("cell").applyInArrow(within_cell, _FOUND)
    if levels == 0:
        return near
    near = cut_lineage(near)

    # How far each point has to look; with fewer than k in its cell, everywhere.
    reach = near.groupBy("point").agg(
        F.when(F.count(F.lit(1)) >= k, F.max("distance")).otherwise(float("inf")).alias("reach")
    )
    corners = cells.groupBy("cell").agg(
        *(F.min(F.col("vector")[d]).alias(f"low{d}") for d in range(width)),
        *(F.max(F.col("vector")[d]).alias(f"high{d}") for d in range(width)),
    )
    boxes = np.array([tuple(r) for r in corners.collect()])
    numbers, low, high = boxes[:, 0].astype(np.int64), boxes[:, 1 : width + 1], boxes[:, width + 1 :]

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                vectors = _vectors(batch, width)
                gap = np.zeros((len(vectors), len(numbers)))
                for d in range(width):
                    x = vectors[:, d, None]
                    gap += np.maximum(0, np.maximum(low[None, :, d] - x, x - high[None, :, d])) ** 2
                # A little wider than the reach, against rounding.
                reach = batch.column("reach").to_numpy(zero_copy_only=False)[:, None] * (1 + 1e-9)
                own = batch.column("cell").to_numpy()[:, None] == numbers[None, :]
                who, where = np.nonzero((np.sqrt(gap) <= reach) & ~own)
                seen = batch.select(["point", "vector", "reach"]).take(pa.array(who))
                yield seen.append_column("cell", pa.array(numbers[where], pa.int64()))

    schema = "point string, vector array<double>, reach double, cell long"
    visitors = cells.join(reach, "point", "left").fillna(float("inf"), ["reach"])
    visitors = visitors.select("point", "vector", "reach", "cell").mapInArrow(visits, schema)
    # Residents have no reach and come first in their cell.
    rows = cells.withColumn("reach", F.lit(None).cast("double")).unionByName(visitors)
    rows = rows.repartition("cell").sortWithinPartitions("cell", F.col("reach").isNotNull(), "point")

    def received(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, residents, names = None, [], []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            visiting = batch.column("reach").is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(cell) != 0) | (np.diff(visiting.astype(int)) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if cell[start] != current:
                    current, residents, names = cell[start], [], []
                if not visiting[start]:
                    residents.append(_vectors(part, width))
                    names.append(_names(part.column("point")))
                    continue
                residents, names = [np.concatenate(residents)], [np.concatenate(names)]
                for at in range(0, part.num_rows, BLOCK):
                    block = part.slice(at, BLOCK)
                    order, distance = _closest(_vectors(block, width), residents[0], k)
                    reach = block.column("reach").to_numpy(zero_copy_only=False)[:, None]
                    yield _pairs(_names(block.column("point")), names[0], order, distance, reach)

    best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), 1, k)
    return (
        near.unionByName(rows.mapInArrow(received, _FOUND))
        .groupBy("point")
        .agg(best.alias("best"))
        .select("point", F.inline("best"))
        .select("point", "neighbour", "distance")
    )
