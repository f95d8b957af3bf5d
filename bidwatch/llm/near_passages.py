"""Passages that documents share nearly, by compact windows.

For one hash function, all subsequences around a text position in which it has
the smallest value form one compact window: a node of the Cartesian tree over
the values. Texts whose windows have the same minimum are compared with the first
of them. A common phrase can hold the minimum in many texts, so those that share
the minima of two hash functions there are compared among themselves too, and
passages that are equal word for word are looked up as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.llm.near_dups import texts_of
from bidwatch.llm.neighbours import joined_spans, shared_keys
from bidwatch.llm.suffixes import anchored_passages, minimisers
from bidwatch.llm.words import blocks, mix, shingles, windows
from bidwatch.session import Scratch

#: A passage at similarity 0.75 agrees in one of these or more with a probability of 99.6 %, in two or more with 95 %;
#: longer passages have several chances.
HASHES = 4


def compact_windows(values: np.ndarray, first: np.ndarray, size: int, width: int) -> np.ndarray:
    """The nodes of each text's Cartesian tree that span ``width`` values or more.

    ``values[i]`` belongs to ``size`` words from word ``i``; the words of text
    ``d`` are ``first[d]`` to ``first[d + 1]``. Returns rows of text, place of the
    smallest value, first place and end of the span. Of equal values within a
    span only the first is a node.
    """
    # A value that is smallest over so wide a span is also smallest in some window of that width, and so are the
    # next smaller ones beside it. So the tree over the minimisers has all the nodes that are wide enough.
    doc, place = minimisers(values, first, size, width)
    rows, stack = [], []
    begin, stop, now = 0, 0, -1
    for d, at, value in zip(doc.tolist(), place.tolist(), values[place].tolist(), strict=True):
        if d != now:
            rows += [(now, p, left, stop) for p, _, left in stack]
            now, stack = d, []
            begin, stop = int(first[d]), int(first[d + 1]) - size + 1
        left = begin
        while stack and stack[-1][1] > value:
            p, _, start = stack.pop()
            rows.append((d, p, start, at))
        if stack:
            if stack[-1][1] == value:
                continue
            left = stack[-1][0] + 1
        stack.append((at, value, left))
    rows += [(now, p, left, stop) for p, _, left in stack]
    found = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return found[found[:, 3] - found[:, 2] >= width]


def _signed_windows(size: int, width: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                grams = windows(block.hashes(), size)
                for k in range(HASHES):
                    values = mix(grams ^ np.uint64(k + 1))
                    found = compact_windows(values, block.first, size, width)
                    key = values[found[:, 1]] >> np.uint64(2) << np.uint64(2) | np.uint64(k)
                    begin = block.first[found[:, 0]]
                    place = (found[:, 2] - begin) << 32 | (found[:, 3] - begin)
                    columns = [key.view(np.int64), ids[block.row + found[:, 0]], place]
                    yield pa.record_batch([pa.array(c) for c in columns], ["key", "doc", "place"])

    return signed


def _innermost(found: pa.StructScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a text's windows; per hash function and place, which of them has the minimum of the ``width`` values from there.

    -1 stands for none. Of nested windows it is the narrowest, as the wider ones have their minima outside.
    """
    keys, places = (found.values.field(name).to_numpy() for name in ("key", "place"))
    start, stop = places >> 32, places & 0xFFFFFFFF
    owner = np.full((HASHES, int(stop.max()) - width + 1), -1, dtype=np.int64)
    for i in np.argsort(start - stop).tolist():
        owner[keys[i] & 3, start[i] : stop[i] - width + 1] = i
    return keys.view(np.uint64), owner


def _crossed(width: int):
    """The minima of every two hash functions over the same places, as one key."""

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((3, 0), dtype=np.int64)]
            for doc, found in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys, owner = _innermost(found, width)
                for one, other in combinations(owner, 2):
                    begin = np.flatnonzero(np.append(True, (np.diff(one) != 0) | (np.diff(other) != 0)))
                    stop = np.append(begin[1:], len(one)) + width - 1
                    full = (one[begin] >= 0) & (other[begin] >= 0)
                    begin, stop = begin[full], stop[full]
                    both = mix(mix(keys[one[begin]]) + keys[other[begin]]).view(np.int64)
                    rows.append(np.stack([both, np.full(len(begin), doc), begin << 32 | stop]))
            yield pa.record_batch([pa.array(c) for c in np.concatenate(rows, axis=1)], ["key", "doc", "place"])

    return cross


def _agreeing(width: int):
    """The places from which all hash functions have a shared minimum, as those of equal passages do."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.flatnonzero((_innermost(found, width)[1] >= 0).all(axis=0)) for found in batch.column(1)]
            rows = pa.record_batch([batch.column(0), pa.array(places, pa.list_(pa.int64()))], ["doc", "anchors"])
            yield rows.filter(pa.array([len(p) > 0 for p in places], pa.bool_()))

    return agree


def _inside(places: np.ndarray, length: int) -> np.ndarray:
    """The places of a text that lie in any of the windows."""
    change = np.zeros(length + 1, dtype=np.int64)
    np.add.at(change, np.minimum(places >> 32, length), 1)
    np.add.at(change, np.minimum(places & 0xFFFFFFFF, length), -1)
    return np.cumsum(change)[:length] > 0


def alike_spans(one: np.ndarray, other: np.ndarray, open_: np.ndarray, width: int, percent: int) -> np.ndarray:
    """The runs of shingles that the other text has nearly the same, as rows of first and last place.

    If ``n`` of the shingles of a window of ``width`` are also in the other text's,
    the windows have ``n`` of ``2 * width - n`` in common, which must reach the
    percentage. Windows that touch or overlap are one run, without the shingles at
    its ends that only one text has. Only open places count.
    """
    if len(one) < width:
        return np.zeros((0, 2), dtype=np.int64)
    both = np.zeros(len(one), dtype=bool)
    both[open_] = np.isin(one[open_], other)
    total = np.concatenate([[0], np.cumsum(both)])
    common = total[width:] - total[:-width]
    begin = np.flatnonzero(100 * common >= percent * (2 * width - common))
    cut = np.flatnonzero(np.diff(begin) > width)
    start, stop = begin[np.append(0, cut + 1)[: len(begin)]], begin[np.append(cut, -1)[: len(begin)]] + width
    shared = np.flatnonzero(both)
    return np.column_stack([shared[np.searchsorted(shared, start)], shared[np.searchsorted(shared, stop) - 1]])


def _cut_out(size: int):
    """Of each pair's text, only the shingles inside its windows go on."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, lengths = [], []
            for found, text in zip(batch.column(2), _shingled(batch.column(3), batch.column(0), size), strict=True):
                places = found.values.field("place").to_numpy()
                parts.append(text[_inside(places, len(text))].tobytes())
                lengths.append(len(text))
            yield pa.record_batch([*batch.columns[:3], pa.array(parts, pa.binary()), pa.array(lengths, pa.int64())], ["a", "b", "windows", "part", "length"])

    return cut_out


def _compared(size: int, width: int, percent: int):
    """Compare the part of one text with the other text, both ways."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, other in enumerate(_shingled(batch.column(5), batch.column(1), size)):
                a, b, length = (batch.column(k)[row].as_py() for k in (0, 1, 4))
                places, theirs = (batch.column(2)[row].values.field(name).to_numpy() for name in ("place", "first_place"))
                part = np.frombuffer(batch.column(3)[row].as_py(), np.uint32)
                open_, one = _inside(places, length), np.zeros(length, dtype=np.uint32)
                one[open_] = part
                for doc, text, against, inside in ((a, one, other, open_), (b, other, part, _inside(theirs, len(other)))):
                    for start, last in alike_spans(text, against, inside, width, percent).tolist():
                        rows.append((doc, start, last + size, min(a, b)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.record_batch([pa.array(c) for c in columns], ["doc", "start", "stop", "first_doc"])

    return compare


def _shingled(texts: pa.Array, docs: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Half of each shingle's hash, enough to tell those of two texts apart; made once for neighbouring rows of a document."""
    docs = docs.to_numpy()
    new = np.ones(len(docs), dtype=bool)
    new[1:] = docs[1:] != docs[:-1]
    times = np.diff(np.append(np.flatnonzero(new), len(docs)))

    def made() -> Iterator[np.ndarray]:
        for block in blocks(texts.filter(pa.array(new))):
            found, begin = shingles(block.hashes(), block.first, size)
            yield from np.split((found >> np.uint64(32)).astype(np.uint32), begin[1:-1])

    return chain.from_iterable(map(repeat, made(), times.tolist()))


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove from each text the passages that a smaller doc_id has too.

    ``passages`` is a result of ``near_passages`` with ``repeats``. All columns and rows stay, but
    ``n_chars``, where there is one, follows the text, and texts that lose all their
    words go.
    """
    later = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "n_words")).alias("_cut"))
    columns, at = docs.columns, docs.columns.index("text")
    joined = docs.join(later, "doc_id", "left").select(*columns, "_cut")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            gone = batch.column(len(columns))
            for row in np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False)):
                block = next(blocks(pa.array([texts[row]], pa.string())))
                keep = np.ones(len(block.data), dtype=bool)
                for span in gone[row].as_py():
                    last = span["start_word"] + span["n_words"] - 1
                    keep[block.start[span["start_word"]] : block.end[last]] = False
                texts[row] = block.data[keep].tobytes().decode()
            parts = [*batch.columns[:-1]]
            parts[at] = pa.array(texts, pa.string())
            whole = [t is None or g is None or bool(t.strip()) for t, g in zip(texts, gone.to_pylist(), strict=True)]
            yield pa.record_batch(parts, columns).filter(pa.array(whole, pa.bool_()))

    out = joined.mapInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else out


def near_passages(
    docs: DataFrame, scratch: Scratch, words: int = 50, size: int = 5, percent: int = 75, repeats: bool = False
) -> DataFrame:
    """Find the passages of ``words`` or more words that other documents have nearly.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns a row per passage and document: ``doc_id``, ``start_word``, ``n_words``
    and ``first_doc_id``, the smallest doc_id that it was found alike with, or its
    own. Two windows of ``words`` words are alike if their sets of ``size``-word
    shingles have a Jaccard similarity of ``percent``; windows that touch or overlap
    are one passage, which begins and ends with words that both have. A-Z count as a-z. Shorter, empty and null texts and rows
    without a doc_id have none; rows that repeat a doc_id count as one document.

    With ``repeats``, only what a document with a smaller doc_id has too counts. A
    passage next to it, of which the document itself is the first, isn't joined to it.

    Of the texts that share a window's minimum, or the minima of two hash functions,
    each is compared with the first one, so the work grows with the texts and not
    with their pairs. Passages that are equal word for word are always found.
    """
    width = words - size + 1
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    rows = docs.mapInArrow(_signed_windows(size, width), "key long, doc long, place long")
    with Scratch(docs.sparkSession) as brief:
        single = scratch.save(shared_keys(rows, brief, "compact-windows"), "shared-windows")
    by_doc = single.groupBy("doc").agg(F.collect_set(F.struct("key", "place")).alias("windows"))
    by_doc = scratch.save(by_doc, "windows-by-text")
    crossed = by_doc.mapInArrow(_crossed(width), "key long, doc long, place long")
    with Scratch(docs.sparkSession) as brief:
        shared = single.unionAll(shared_keys(crossed, brief, "crossed-windows")).where("doc <> first_doc")
        pairs = shared.groupBy(F.col("doc").alias("a"), F.col("first_doc").alias("b")).agg(
            F.collect_set(F.struct("place", "first_place")).alias("windows")
        )
        pairs = scratch.save(pairs, "passage-pairs")
    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), scratch)
    own = pairs.join(texts.toDF("a", "text"), "a").select("a", "b", "windows", "text")
    kind = pairs.schema["windows"].dataType.simpleString()
    parts = own.mapInArrow(_cut_out(size), f"a long, b long, windows {kind}, part binary, length long")
    both = parts.join(texts.toDF("b", "text"), "b").select(*parts.columns, "text")
    near = both.mapInArrow(_compared(size, width, percent), "doc long, start long, stop long, first_doc long")
    equal = anchored_passages(docs, by_doc.mapInArrow(_agreeing(width), "doc long, anchors array<long>"), scratch, words, words)
    spans = near.unionAll(equal)
    found = joined_spans(spans.where("first_doc < doc") if repeats else spans)
    return found.select(
        F.col("doc").alias("doc_id"), F.col("start").alias("start_word"), (F.col("stop") - F.col("start")).alias("n_words"),
        F.col("first_doc").alias("first_doc_id"),
    )
