"""Hard negatives for embedding training, found with packed R-trees.

Rows are tiled by label and coordinate (sort-tile-recursive) and packed into
trees of a few thousand rows. The box around the rows below a node bounds their
inner products with an anchor, so a best-first search skips boxes that lie
outside the wanted scores or below the best rows found so far. Anchors search in
blocks; each block meets every tree once.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwatch.session import Scratch

LEAF_ROWS, FAN_OUT = 64, 8
TREE_ROWS = LEAF_ROWS * FAN_OUT * FAN_OUT
BLOCK_ANCHORS = 1024
#: Trees that meet the anchors in one task; they and the anchors' blocks are shuffled to it.
TREES_PER_CELL, LEAST_CELLS = 60, 64
SLABS = 16
NOBODY = np.iinfo(np.int64).max
PACKED = "ids binary, labels binary, points binary, positives binary"


def tiled_order(labels: np.ndarray, points: np.ndarray, size: int) -> np.ndarray:
    """Order rows so that each ``size`` consecutive ones, and each of their parts down to a leaf, lie close together.

    Every step sorts by label and by the coordinate that spreads most.
    """
    if not points.shape[1]:
        return np.argsort(labels, kind="stable")
    order = np.lexsort((points[:, np.argmax(np.ptp(points, axis=0))], labels))
    if size <= LEAF_ROWS:
        return order
    parts = (order[at : at + size] for at in range(0, len(order), size))
    return np.concatenate([part[tiled_order(labels[part], points[part], size // FAN_OUT)] for part in parts])


class Tree:
    """A packed R-tree: node ``i`` of a level covers the rows from ``i`` times its size on."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        self.sizes = [TREE_ROWS, TREE_ROWS // FAN_OUT, LEAF_ROWS]
        begins = [np.arange(0, len(ids), size) for size in self.sizes]
        self.level_begin = np.cumsum([0] + [len(b) for b in begins])
        self.low, self.high = (np.concatenate([f.reduceat(points, b) for b in begins]) for f in (np.minimum, np.maximum))
        self.label_low, self.label_high = (
            np.concatenate([f.reduceat(labels, b) for b in begins]) for f in (np.minimum, np.maximum)
        )

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each anchor can have with the rows of each node."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


class Search:
    """The best rows of each of a block's anchors, for each of its score windows.

    With ``same``, rows with the anchor's label count, otherwise all others.
    """

    def __init__(self, ids, labels, points, low, high, best: int, same: bool):
        self.ids, self.labels, self.points, self.same = ids, labels, points, same
        self.low, self.high = low, high
        self.scores = np.full((*low.shape, best), -np.inf)
        self.found = np.full((*low.shape, best), NOBODY)

    def visit(self, tree: Tree) -> None:
        """Search a tree, the most promising box first."""
        least, most = tree.bounds(self.points)
        one = (tree.label_low == self.labels[:, None]) & (tree.label_high == self.labels[:, None])
        inside = (tree.label_low <= self.labels[:, None]) & (tree.label_high >= self.labels[:, None])
        most[~inside if self.same else one] = -np.inf
        queue = [(-most[:, 0].max(), 0, 0)]
        while queue:
            _, level, at = heappop(queue)
            node = tree.level_begin[level] + at
            wanted = (most[:, node, None] >= np.maximum(self.low, self.scores[:, :, -1])) & (least[:, node, None] <= self.high)
            rows = np.flatnonzero(wanted.any(axis=1) & (most[:, node] > -np.inf))
            if not len(rows):
                continue
            if level == 2:
                self._take(rows, tree, slice(at * LEAF_ROWS, (at + 1) * LEAF_ROWS))
                continue
            below = tree.level_begin[level + 1]
            for child in range(at * FAN_OUT, min((at + 1) * FAN_OUT, tree.level_begin[level + 2] - below)):
                heappush(queue, (-most[rows, below + child].max(), level + 1, child))

    def _take(self, rows: np.ndarray, tree: Tree, leaf: slice) -> None:
        score = self.points[rows] @ tree.points[leaf].T
        fits = ((tree.labels[leaf] == self.labels[rows, None]) == self.same) & (tree.ids[leaf] != self.ids[rows, None])
        least = np.maximum(self.low[rows], self.scores[rows, :, -1])
        fits = fits[:, None] & (score[:, None] >= least[:, :, None]) & (score[:, None] <= self.high[rows][:, :, None])
        at, window = np.nonzero(fits.any(axis=2))
        fits, row = fits[at, window], rows[at]
        scores = np.hstack([self.scores[row, window], np.where(fits, score[at], -np.inf)])
        ids = np.hstack([self.found[row, window], np.where(fits, tree.ids[leaf], NOBODY)])
        order = np.lexsort((ids, -scores))[:, : self.scores.shape[2]]
        self.scores[row, window] = np.take_along_axis(scores, order, axis=1)
        self.found[row, window] = np.take_along_axis(ids, order, axis=1)


def _pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Cut a stream of batches into tables of ``size`` rows."""
    held, n = [], 0
    for batch in batches:
        while len(batch):
            held.append(batch.slice(0, size - n))
            n += len(held[-1])
            batch = batch.slice(len(held[-1]))
            if n == size:
                yield pa.Table.from_batches(held).combine_chunks()
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _lists(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _packed(size: int):
    """Pack ``vec_id, label, point, positives`` into one row per ``size`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches, size):
            ids, labels = (rows[name].to_numpy() for name in ("vec_id", "label"))
            points, positives = _lists(rows["point"], np.float64), _lists(rows["positives"], np.int64)
            order = tiled_order(labels, points, size // FAN_OUT)
            parts = [pa.array([part[order].tobytes()], pa.binary()) for part in (ids, labels, points, positives)]
            yield pa.record_batch(parts, ["ids", "labels", "points", "positives"])

    return pack


def _unpacked(row: dict) -> list[np.ndarray]:
    ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
    points, positives = np.frombuffer(row["points"]), np.frombuffer(row["positives"], np.int64)
    return [ids, labels, points.reshape(len(ids), -1), positives.reshape(len(ids), -1)]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(len(batch)):
            yield {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _found(best: int, shares: tuple[int, int] | None):
    """Search each block's trees; the score windows are shares of the positives' scores, if given."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pairs in groupby(_pairs(batches), lambda pair: pair["block"]["ids"]):
            search = positives = None
            for pair in pairs:
                if search is None:
                    *anchors, positives = _unpacked(pair["block"])
                    if shares is None:
                        positives = np.full((len(positives), 2), NOBODY)
                    scores = positives[:, 1::2]
                    windows = [np.full(scores.shape, -np.inf), np.full(scores.shape, np.inf)]
                    if shares is not None:
                        windows = [-(-shares[0] * scores // 100) + 0.0, shares[1] * scores // 100 + 0.0]
                        windows[0][positives[:, ::2] == NOBODY] = np.inf
                    search = Search(*anchors, *windows, best, same=shares is None)
                search.visit(Tree(*_unpacked(pair["tree"])[:3]))
            row, window, at = np.nonzero(search.found != NOBODY)
            columns = [
                search.ids[row],
                positives[row, 2 * window],
                positives[row, 2 * window + 1],
                search.found[row, window, at],
                search.scores[row, window, at].astype(np.int64),
            ]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], FOUND)

    return found


FOUND = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def _searched(anchors: DataFrame, trees: DataFrame, cells: int, best: int, shares: tuple[int, int] | None) -> DataFrame:
    """Let every block of anchors search every tree and keep the ``best`` rows for each anchor and window."""
    blocks = anchors.select(F.struct("*").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"))
    trees = trees.select(F.struct("*").alias("tree"), F.pmod(F.xxhash64("ids"), F.lit(cells)).cast("int").alias("cell"))
    met = blocks.hint("merge").join(trees, "cell").select("block", "tree")
    rows = met.mapInArrow(_found(best, shares), ", ".join(f"{name} long" for name in FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scratch: Scratch,
    positives: int = 5,
    negatives: int = 3,
    shares: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and positive, find the best rows of other labels that score close below the positive.

    ``vectors`` needs ``vec_id``, ``label`` (integers) and ``embedding`` (array of
    numbers); other columns are ignored. A component ``x`` counts as
    ``floor(scale * x)``, and a row's score is its inner product with the anchor,
    exact below 2 ** 53. An anchor's positives are the ``positives`` other rows of
    its label with the highest scores. Its negatives for a positive are the
    ``negatives`` rows of other labels with the highest scores from ``shares[0]``
    to ``shares[1]`` percent of the positive's. Ties go to the smaller vec_id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; positives without negatives have no row. Rows with a null
    vec_id, label, embedding or component, or one that isn't finite, take no part.
    Shorter vectors count as if they ended in zeros. Of rows that repeat a vec_id
    the one with the smallest label, then embedding, counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), point.alias("point")).alias("row")
    )
    rows = scratch.save(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "points")
    cuts = F.percentile_approx(F.get("point", F.lit(0)), [k / SLABS for k in range(1, SLABS)])
    dims, cuts = rows.select(F.max(F.size("point")), cuts).first()
    slab = F.size(F.filter(F.array(*map(F.lit, cuts or [])), lambda cut: cut < F.get("point", F.lit(0))))
    padded = F.concat("point", F.array_repeat(F.lit(0.0), F.lit(dims or 0) - F.size("point")))
    rows = rows.select("vec_id", "label", slab.alias("slab"), padded.alias("point"))

    def packed(rows: DataFrame, positives: Column, size: int) -> DataFrame:
        order = ["label", "slab", F.get("point", F.lit(1)), "vec_id"]
        near = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        return near.select("vec_id", "label", "point", positives.alias("positives")).mapInArrow(_packed(size), PACKED)

    none = F.array().cast("array<long>")
    trees = scratch.save(packed(rows, none, TREE_ROWS), "trees")
    cells = max(LEAST_CELLS, trees.count() // TREES_PER_CELL)
    anchors = rows.where(is_anchor)
    near = _searched(packed(anchors, none, BLOCK_ANCHORS), trees, cells, positives, None)
    listed = F.flatten(F.collect_list(F.array("vec_id", "score")))
    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(listed.alias("listed"))
    listed = scratch.save(anchors.join(listed, "vec_id"), "positives")
    filled = F.concat("listed", F.array_repeat(F.lit(int(NOBODY)), 2 * positives - F.size("listed")))
    far = _searched(packed(listed, filled, BLOCK_ANCHORS), trees, cells, negatives, shares)
    return far.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
