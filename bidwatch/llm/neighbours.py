"""Rows of different documents that share a key, found by sorting.

Most keys of a corpus occur once. Sorting brings equal keys together, and one
look at each row's neighbours drops the rest without grouping them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidwatch.session import Scratch


NAMES = ["key", "doc", "place", "first_doc", "first_place"]
ROWS = ", ".join(f"{name} long" for name in NAMES)


def _told(rows: np.ndarray, first: np.ndarray | None) -> pa.RecordBatch:
    """Rows of key, doc and place with the doc and place of their first row, null if that isn't known."""
    first = [pa.nulls(rows.shape[1], pa.int64())] * 2 if first is None else map(pa.array, first)
    return pa.record_batch([*map(pa.array, rows), *first], NAMES)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop runs of a key within one document; tell the others their first row.

    A partition's first run may have begun before it, and its last run may go on
    behind it; their rows are kept without a first row. Of a run that goes on in the next batch
    only the rows of its first document are held back.
    """
    begun, held = None, np.zeros((3, 0), dtype=np.int64)
    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([batch.column(k).to_numpy() for k in range(3)])
        if begun is None:
            begun = np.array([rows[0, 0], -1, -1])
        same = int(np.searchsorted(rows[0], begun[0], "right"))
        if begun[1] == -1 and same:
            yield _told(rows[:, :same], None)
        elif same:
            held = np.hstack([held, rows[:, :same]])
            if held[1, -1] != begun[1]:
                yield _told(held, np.repeat(begun[1:, None], held.shape[1], axis=1))
                held = held[:, :0]
        rows = rows[:, same:]
        if not rows.shape[1]:
            continue
        begin = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        end = np.append(begin[1:], rows.shape[1])
        several = rows[1, begin] != rows[1, end - 1]
        keep, first = np.repeat(several, end - begin), np.repeat(begin, end - begin)
        yield _told(rows[:, keep], rows[1:, first[keep]])
        begun = rows[:, begin[-1]]
        held = rows[:, :0] if several[-1] else rows[:, begin[-1] :]
    if held.shape[1]:
        yield _told(held, None)


def _closed(firsts: dict[int, tuple[int, int]]):
    """Tell the rows at the ends of partitions their first row; drop those whose key only one document has."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(3).is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(known))
            rows = np.stack([batch.column(k).to_numpy()[~known] for k in range(3)])
            rows = rows[:, np.isin(rows[0], list(firsts))]
            if rows.shape[1]:
                keys, at = np.unique(rows[0], return_inverse=True)
                yield _told(rows, np.array([firsts[key] for key in keys.tolist()])[at].T)

    return close


def shared_keys(rows: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The rows of ``key, doc, place`` (integers) whose key other documents have too.

    Adds ``first_doc`` and ``first_place``: the smallest doc with the key and its
    smallest place. The range partitions end within a frequent key where that
    is needed, so no task gets all its rows. Only the first and last key of each partition are
    looked up again, from a map of at most two entries for each.
    """
    order = ["key", "doc", "place"]
    ordered = rows.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    found = scratch.save(ordered.mapInArrow(_runs, ROWS), name)
    open_ = [row.key for row in found.where("first_doc is null").select("key").distinct().collect()]
    ends = found.where(F.col("key").isin(open_)).groupBy("key").agg(F.min(F.struct("doc", "place")).alias("first"), F.max("doc").alias("last"))
    firsts = {row.key: tuple(row[1]) for row in ends.where("first.doc <> last").collect()}
    return found.mapInArrow(_closed(firsts), ROWS)


def joined_spans(spans: DataFrame) -> DataFrame:
    """Join the spans ``doc, start, stop`` of a document that touch or overlap.

    Each keeps the smallest ``first_doc`` of its parts.
    """
    # A frequent passage has a span per partner; this leaves as many as the document has words at most.
    spans = spans.groupBy("doc", "start").agg(F.max("stop").alias("stop"), F.min("first_doc").alias("first_doc"))
    before = Window.partitionBy("doc").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    rows = spans.withColumn("new", F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True)).cast("int"))
    order = Window.partitionBy("doc").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.withColumn("span", F.sum("new").over(order)).groupBy("doc", "span")
    return joined.agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first_doc").alias("first_doc")).drop("span")
