"""Passages that documents share word for word, by a sparse suffix array.

Only suffixes at minimiser positions are kept: the same words choose the same
positions in every text, and every passage of the wanted length has one. The
suffixes are sorted by their first words; those equal to a neighbour's are
extended to both sides until the passage is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.llm.neighbours import joined_spans, shared_keys
from bidwatch.llm.words import blocks, windows
from bidwatch.session import Scratch


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of every ``width`` neighbouring values, the leftmost of equal ones."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    low = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while 2 * done <= width:
        low = np.minimum(low[:-done], low[done:])
        done *= 2
    if done < width:
        low = np.minimum(low[:n], low[width - done : width - done + n])
    return (low[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def minimisers(values: np.ndarray, first: np.ndarray, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that are smallest in some window of ``width`` values of one text.

    ``values[i]`` belongs to ``size`` words from word ``i``; the words of text
    ``d`` are ``first[d]`` to ``first[d + 1]``. Returns texts and places, sorted.
    """
    least = sliding_minima(values, width)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(least)]
    inside = np.arange(len(least)) + width + size - 1 <= first[doc + 1]
    place = np.unique(least[inside])
    return np.searchsorted(first, place, "right") - 1, place


def _suffixes(words: int, prefix: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                starts = windows(block.hashes(), prefix)
                doc, place = minimisers(starts, block.first, prefix, words - prefix + 1)
                columns = [starts[place].view(np.int64), ids[block.row + doc], place - block.first[doc]]
                yield pa.record_batch([pa.array(c) for c in columns], ["key", "doc", "place"])

    return choose


def _extended(words: int, prefix: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                every, found = windows(block.hashes(), words), [np.zeros((3, 0), dtype=np.int64)]
                for row in range(len(block)):
                    begin, stop = block.first[row], block.first[row + 1] - words + 1
                    anchors = np.array(batch.column(2)[block.row + row].as_py()) + begin
                    near = np.unique((anchors[:, None] - np.arange(words - prefix + 1)).ravel())
                    near = near[(near >= begin) & (near < stop)]
                    found.append(np.stack([every[near].view(np.int64), np.full(len(near), ids[block.row + row]), near - begin]))
                yield pa.record_batch([pa.array(c) for c in np.concatenate(found, axis=1)], ["key", "doc", "place"])

    return extend


def anchored_passages(docs: DataFrame, anchors: DataFrame, scratch: Scratch, words: int, prefix: int) -> DataFrame:
    """The windows of ``words`` words that several documents have, as ``doc, start, stop, first_doc``.

    Only windows that hold the ``prefix`` words from one of the document's
    ``anchors`` (``doc`` and an array of places) are looked at.
    """
    anchored = docs.join(anchors.withColumnRenamed("doc", "doc_id"), "doc_id").select("doc_id", "text", "anchors")
    longer = anchored.mapInArrow(_extended(words, prefix), "key long, doc long, place long")
    passages = shared_keys(longer, scratch, "passages")
    return passages.select("doc", F.col("place").alias("start"), (F.col("place") + words).alias("stop"), "first_doc")


def shared_passages(docs: DataFrame, scratch: Scratch, words: int = 50, prefix: int = 25) -> DataFrame:
    """Find the passages of ``words`` or more words that several documents have.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    A-Z count as a-z, and any white space separates words. Returns a row per
    passage and document: ``doc_id``, ``start_word``, ``n_words`` and
    ``first_doc_id``, the smallest doc_id that has one of its windows. Passages that
    touch or overlap are one. A passage repeated within one document only doesn't
    count. Shorter, empty and null texts and rows without a doc_id have none; rows
    that repeat a doc_id count as one document.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    suffixes = docs.mapInArrow(_suffixes(words, prefix), "key long, doc long, place long")
    anchors = shared_keys(suffixes, scratch, "suffixes").groupBy("doc").agg(F.collect_set("place").alias("anchors"))
    found = joined_spans(anchored_passages(docs, anchors, scratch, words, prefix))
    return found.select(
        F.col("doc").alias("doc_id"), F.col("start").alias("start_word"), (F.col("stop") - F.col("start")).alias("n_words"),
        F.col("first_doc").alias("first_doc_id"),
    )
