"""Vectors compressed to a few small codes, with codebooks found by dual-tree clustering.

Every vector is cut into equal parts, and each part is replaced by the index of
the nearest entry of that part's codebook. The codebooks are improved in rounds:
every part is assigned to its nearest entry, then every entry moves to the mean
of its parts. All arithmetic is on whole numbers, so results don't depend on the
order in which machines add up.

The assignment compares trees, not points. Blocks of vectors hold, for each part,
a tree of boxes with the sum and number of the points inside, built once and
stored. The entries form such a tree too. Where the nearest corner of one box of
entries is farther away than the farthest corner of another, its entries can't
be nearest and are dropped for all points of the box at once; a box with one
entry left is assigned whole, by its stored sum. Only the points of leaves that
stay undecided are compared one by one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tableprofile.llm.common import stored

#: Vectors of one block, and points of one leaf.
BLOCK, LEAF = 4096, 32
#: Scaled components beyond this count as this, so that squared distances fit in 64 bits.
LARGEST = 1 << 27


@dataclass
class Tree:
    """Points in tree order: node ``i`` of level ``l`` holds the ``i``-th of ``2**l`` equal runs.

    The points are padded with copies to fill the last runs; ``real`` is False
    for these, and sums and counts leave them out. ``low``, ``high``, ``total``
    and ``count`` have one array for each level.
    """

    points: np.ndarray
    source: np.ndarray
    real: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    total: list[np.ndarray]
    count: list[np.ndarray]

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        """Splits at the middle of the widest dimension until runs hold ``leaf`` points."""
        n, width = points.shape
        levels = max(0, (n - 1) // leaf).bit_length()
        source = np.minimum(np.arange(leaf << levels), n - 1)
        real = np.arange(leaf << levels) < n
        for level in range(levels):
            source, real = source.reshape(1 << level, -1), real.reshape(1 << level, -1)
            nodes = points[source]
            widest = np.ptp(nodes, axis=1).argmax(axis=1)
            order = np.take_along_axis(nodes, widest[:, None, None], axis=2)[:, :, 0].argsort(axis=1, kind="stable")
            source, real = np.take_along_axis(source, order, 1), np.take_along_axis(real, order, 1)
        source, real = source.ravel(), real.ravel()
        runs = points[source].reshape(1 << levels, leaf, width)
        inside = real.reshape(1 << levels, leaf)
        low, high = [runs.min(axis=1)], [runs.max(axis=1)]
        total, count = [(runs * inside[:, :, None]).sum(axis=1, dtype=np.int64)], [inside.sum(axis=1)]
        for _ in range(levels):
            low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
            high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
            total.insert(0, total[0][::2] + total[0][1::2])
            count.insert(0, count[0][::2] + count[0][1::2])
        return cls(points[source], source, real, low, high, total, count)


def _square(gap: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", gap, gap)


def nearest(tree: Tree, codebook: np.ndarray) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """The nearest entry of every point, as ``(level, nodes, entries)`` for nodes assigned whole.

    ``level`` is None for single points. Ties go to the entry listed first.
    """
    entries = Tree.over(codebook, 1)
    depth = len(entries.low) - 1
    nodes, maybe = np.zeros(1, np.int64), np.ones((1, 1), bool)
    for level in range(max(depth, len(tree.low) - 1) + 1):
        if 0 < level < len(tree.low):
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            maybe = maybe.repeat(2, axis=0)
        if 0 < level <= depth:
            maybe = maybe.repeat(2, axis=1)
        at, of = min(level, len(tree.low) - 1), min(level, depth)
        maybe = maybe & (entries.count[of] > 0)
        low, high = tree.low[at][nodes, None].astype(np.int64), tree.high[at][nodes, None].astype(np.int64)
        closest = _square(np.maximum(0, np.maximum(entries.low[of] - high, low - entries.high[of])))
        farthest = _square(np.maximum(entries.high[of] - low, high - entries.low[of]))
        reach = np.where(maybe, farthest, np.iinfo(np.int64).max).min(axis=1)
        maybe &= closest <= reach[:, None]
        if of == depth:
            sure = maybe.sum(axis=1) == 1
            if sure.any():
                yield at, nodes[sure], entries.source[maybe[sure].argmax(axis=1)]
            nodes, maybe = nodes[~sure], maybe[~sure]
        if not len(nodes):
            return
    size = len(tree.points) // len(tree.low[-1])
    points = (nodes[:, None] * size + np.arange(size)).ravel()
    allowed = np.zeros((len(nodes), len(codebook)), bool)
    row, column = np.nonzero(maybe)
    allowed[row, entries.source[column]] = True
    apart = _square(tree.points[points, None].astype(np.int64) - codebook)
    yield None, points, np.where(allowed.repeat(size, axis=0), apart, np.iinfo(np.int64).max).argmin(axis=1)


def _sums(tree: Tree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points nearest to each entry."""
    total, count = np.zeros_like(codebook), np.zeros(len(codebook), np.int64)
    for level, nodes, entry in nearest(tree, codebook):
        inside = tree.real[nodes] if level is None else tree.count[level][nodes]
        sums = tree.points[nodes] * inside[:, None] if level is None else tree.total[level][nodes]
        np.add.at(total, entry, sums)
        np.add.at(count, entry, inside)
    return total, count


def _codes(tree: Tree, codebook: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each of the ``n`` points in their first order, and its squared distance."""
    found = np.zeros(len(tree.points), np.int64)
    for level, nodes, entry in nearest(tree, codebook):
        if level is None:
            found[nodes] = entry
        else:
            found.reshape(1 << level, -1)[nodes] = entry[:, None]
    code, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    code[tree.source] = found
    error[tree.source] = _square(tree.points.astype(np.int64) - codebook[found])
    return code, error


def _whole_numbers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``doc`` (all other columns) and ``vector``, scaled and rounded down; rows without a finite vector go."""
    given = vectors[column]
    finite = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(given, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    rest = [vectors[c] for c in vectors.columns if c != column]
    return vectors.filter(given.isNotNull() & finite & (F.size(given) > 0)).select(
        F.struct(*rest).alias("doc"), whole.alias("vector"))


def _blocks(rows: DataFrame, parts: int) -> DataFrame:
    """Blocks of at most ``BLOCK`` rows: their ``docs`` and one tree for each part."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                piece = batch.slice(start, BLOCK)
                flat = piece.column("vector").flatten().to_numpy().reshape(piece.num_rows, parts, -1)
                trees = [Tree.over(np.ascontiguousarray(flat[:, p]), LEAF) for p in range(parts)]
                docs = pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), piece.column("doc"))
                yield pa.RecordBatch.from_arrays([docs, pa.array([pickle.dumps(trees)], pa.binary())], ["docs", "trees"])

    kind = rows.select(F.array("doc").alias("docs")).schema
    return rows.mapInArrow(build, kind.add("trees", "binary"))


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: entries at the rounded-down mean of their parts; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for packed in batch.column("trees"):
                for p, tree in enumerate(pickle.loads(packed.as_py())):
                    sums, n = _sums(tree, codebooks[p])
                    total[p] += sums
                    count[p] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(count.repeat(width))],
            ["place", "total", "n"])

    sums = blocks.select("trees").mapInArrow(add, "place long, total long, n long")
    moved = codebooks.copy().ravel()
    # One row for each number in the codebooks.
    for place, total, n in sums.groupBy("place").agg(F.sum("total"), F.sum("n")).collect():
        if n:
            moved[place] = total // n
    return moved.reshape(codebooks.shape)


def compress(vectors: DataFrame, column: str = "embedding", order: str = "vec_id", parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``doc, code, error`` for each vector, and the codebooks as an array (part, entry, position).

    ``doc`` holds the other columns, ``code`` the entry's index for each part and
    ``error`` the sum of squared distances in units of ``1/scale``. The first
    ``entries`` vectors by ``order`` start the codebooks; fewer vectors give
    fewer entries. Vectors that are null, empty or not finite are left out, as
    are those whose length differs from the first one's; that length must be a
    multiple of ``parts``. Without any vector the result and the codebooks are empty.
    """
    rows = _whole_numbers(vectors, column, scale)
    first = rows.orderBy(F.col("doc").getField(order).asc_nulls_last(), "vector")
    length = next((len(r.vector) for r in first.select("vector").limit(1).collect()), 0)
    if length % parts:
        raise ValueError(f"vectors of {length} numbers can't be cut into {parts} equal parts")
    start = first.filter(F.size("vector") == length).select("vector").limit(entries).collect()
    codebooks = np.array([r.vector for r in start], np.int64).reshape(len(start), parts, length // parts).swapaxes(0, 1)
    blocks = stored(_blocks(rows.filter(F.size("vector") == length), parts), "vector-blocks")
    for _ in range(rounds if start else 0):
        codebooks = _moved(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, packed in zip(batch.column("docs"), batch.column("trees"), strict=True):
                found = [_codes(t, codebooks[p], len(docs)) for p, t in enumerate(pickle.loads(packed.as_py()))]
                code = np.stack([c for c, _ in found], axis=1)
                codes = pa.ListArray.from_arrays(pa.array(np.arange(len(docs) + 1) * parts, pa.int32()),
                                                 pa.array(code.ravel(), pa.int32()))
                error = pa.array(sum(e for _, e in found))
                yield pa.RecordBatch.from_arrays([docs.values, codes, error], ["doc", "code", "error"])

    kind = rows.select("doc").schema.add("code", ArrayType(IntegerType())).add("error", "long")
    return blocks.mapInArrow(encode, kind), codebooks
