"""How severe a text's abuse is, by cumulative-link ordinal regression.

A text is the set of its words and their beginnings, which catch inflected and
compound words, hashed into a fixed number of places. One weight per place serves all grades; ordered thresholds cut the weighted sum
into grades, so that P(grade > k) = sigmoid(sum - threshold k).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.llm.words import ALPHANUMERIC, Block, blocks, span_hashes

PLACES = 1 << 18
#: Places that fewer sampled texts hold keep the weight 0, as do those whose share among graded texts is
#: within so many standard errors of that among all: many weak hints would only fit the sample.
LEAST_TEXTS, LEAST_ERRORS = 5, 4.0
#: Bytes of the beginnings that count besides the whole word.
BEGINNINGS = (5, 6, 7)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        """Per text and threshold the probability of a higher grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -50, 50)))


def _places(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The different places of each text of a block: the text's row and the place, sorted."""
    row = np.repeat(np.arange(len(block), dtype=np.int64), np.diff(block.first))
    keys = [row * PLACES + (block.hashes() % np.uint64(PLACES)).astype(np.int64)]
    for size in BEGINNINGS:
        long = np.flatnonzero(block.end - block.start > size)
        begin = span_hashes(block.data, block.start[long], block.start[long] + size, lower=True) + np.uint64(size)
        keys.append(row[long] * PLACES + (begin % np.uint64(PLACES)).astype(np.int64))
    return np.divmod(np.unique(np.concatenate(keys)), PLACES)


def word_places(column: pa.Array) -> Iterator[np.ndarray]:
    """The places of each text, in lower case and without punctuation."""
    for block in blocks(column, ALPHANUMERIC):
        row, place = _places(block)
        yield from np.split(place.astype(np.int32), np.searchsorted(row, np.arange(1, len(block))))


def _sums(weights: np.ndarray, places: np.ndarray, length: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[places])])
    end = np.cumsum(length)
    return total[end] - total[end - length]


def _telling(texts: list[np.ndarray], graded: np.ndarray) -> np.ndarray:
    """Which places differ between texts of grade 0 and others."""
    held = np.bincount(np.concatenate(texts), minlength=PLACES)
    among = np.bincount(np.concatenate([t for t, g in zip(texts, graded, strict=True) if g]), minlength=PLACES)
    share, n = held / len(texts), graded.sum()
    return (held >= LEAST_TEXTS) & (np.abs(among - n * share) >= LEAST_ERRORS * np.sqrt(n * share * (1 - share) + 1e-9))


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray, rounds: int = 200, ridge: float = 1e-4) -> OrdinalModel:
    """Fit weights and thresholds by maximum likelihood to grades 0, 1, 2 and so on.

    Without texts, or with one grade only, the model gives grade 0 to all.
    """
    levels = int(grades.max(initial=0))
    if not levels:
        return OrdinalModel(np.zeros(PLACES, dtype=np.float32), np.full(1, 50.0))
    length, places = np.array([len(t) for t in texts]), np.concatenate(texts)
    used = _telling(texts, grades > 0)
    keep = used[places]
    length = np.add.reduceat(np.append(keep, False).astype(np.int64), np.cumsum(length) - length) * (length > 0)
    places = places[keep]
    higher = grades[:, None] > np.arange(levels)
    share = np.clip(higher.mean(axis=0), 1e-3, 1 - 1e-3)
    theta = np.append(np.zeros(PLACES), np.log((1 - share) / share))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    owner = np.repeat(np.arange(len(texts)), length)
    for step in range(1, rounds + 1):
        thresholds = np.sort(theta[PLACES:])
        above = OrdinalModel(theta[:PLACES], thresholds).above(_sums(theta[:PLACES], places, length))
        # The likelihood of a grade is the gap between its two neighbours' probabilities.
        edges = np.column_stack([np.ones(len(texts)), above, np.zeros(len(texts))])
        own = np.maximum(edges[np.arange(len(texts)), grades] - edges[np.arange(len(texts)), grades + 1], 1e-9)
        slopes = np.pad(above * (1 - above), ((0, 0), (1, 1)))
        low, high = slopes[np.arange(len(texts)), grades], slopes[np.arange(len(texts)), grades + 1]
        by_sum = (low - high) / own / len(texts)
        by_threshold = np.zeros(levels + 2)
        np.add.at(by_threshold, grades, -low / own / len(texts))
        np.add.at(by_threshold, grades + 1, high / own / len(texts))
        slope = np.append(np.bincount(places, by_sum[owner], PLACES) * used - ridge * theta[:PLACES], by_threshold[1:-1])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(theta[:PLACES].astype(np.float32), np.sort(theta[PLACES:]))


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray, severe: int = 4) -> np.ndarray:
    """Grades for texts of which only is known whether they are toxic.

    Clean texts have grade 0. Words that toxic texts hold 20 times as often as
    clean ones tell abuse; a toxic text has grade 2 with ``severe`` or more
    different ones, else 1.
    """
    if not toxic.any():
        return np.zeros(len(toxic), dtype=np.int64)
    bad = np.bincount(np.concatenate([t for t, x in zip(texts, toxic, strict=True) if x]), minlength=PLACES)
    clean = [t for t, x in zip(texts, toxic, strict=True) if not x]
    fine = np.bincount(np.concatenate(clean), minlength=PLACES) if clean else np.zeros(PLACES)
    telling = (bad >= LEAST_TEXTS) & (bad / toxic.sum() > 20 * (fine + 1) / max(len(clean), 1))
    return np.array([x * (1 + (telling[t].sum() >= severe)) for t, x in zip(texts, toxic.astype(int), strict=True)])


def train_severity(docs: DataFrame, labels: DataFrame, sample: int = 10000) -> OrdinalModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``, 1 for toxic.
    """
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [places.tobytes() for places in word_places(batch.column(0))]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1)], ["places", "toxic"])

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", (F.col("toxic") > 0).alias("toxic"))
    rows = joined.mapInArrow(features, "places binary, toxic boolean").collect()
    texts = [np.frombuffer(r.places, dtype=np.int32) for r in rows]
    return fit_ordinal(texts, severity_grades(texts, np.array([r.toxic for r in rows], dtype=bool)))


def toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Grade each document's severity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per input row: ``doc_id``, ``severity`` (the expected grade, 0 to the
    highest), ``grade`` (the highest grade that is reached with a probability of a
    half or more) and ``toxic`` (grade above 0). A null or empty text has no words
    and gets what the thresholds alone give.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), ALPHANUMERIC):
                row, place = _places(block)
                sums = np.bincount(row, model.weights[place], len(block))
                above = model.above(sums)
                reached = (above >= 0.5).sum(axis=1)
                ids = batch.column(0)[block.row : block.row + len(block)]
                columns = [ids, pa.array(above.sum(axis=1)), pa.array(reached), pa.array(reached > 0)]
                yield pa.record_batch(columns, ["doc_id", "severity", "grade", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(grade, f"doc_id {kind}, severity double, grade long, toxic boolean")
