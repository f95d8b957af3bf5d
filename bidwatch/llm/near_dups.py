"""Near-duplicate documents by MinHash.

Each text becomes the set of its five-word shingles. Universal hash minima,
cut into bands, bring similar sets into shared buckets; signatures and then
the full sets confirm a link; links grow into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.operators.components import components
from bidwatch.llm.words import blocks, mix, shingles
from bidwatch.session import Scratch

#: A pair at similarity 0.75 shares no band with probability (1 - 0.75 ** 4) ** 36, about one in a million.
BANDS, BAND_ROWS = 36, 4
HASHES = BANDS * BAND_ROWS
PARITY_WORDS = 16
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_ADDENDS = mix(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64))

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, minima binary, bands array<long>, parity array<long>"


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    for block in blocks(column):
        found, begin = shingles(block.hashes(), block.first, size)
        for row in range(len(block)):
            yield np.unique(found[begin[row] : begin[row + 1]])


def _parity(sets: list[np.ndarray]) -> np.ndarray:
    """Per set 1,024 bits, each the parity of the members that fall on it.

    Two sets' bits differ in at most as many places as the sets have members
    that are not common, so they can rule a pair out, but never wrongly.
    """
    bits = 64 * PARITY_WORDS
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (mix(np.concatenate(sets) + np.uint64(7)) >> np.uint64(54)).astype(np.int64)
    odd = np.bincount(row * bits + place, minlength=len(sets) * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), PARITY_WORDS)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            for at in range(0, len(sets), 500):
                yield _sketch(batch.column(0)[at : at + 500], sets[at : at + 500])

    return sketch


def _sketch(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    count = np.array([len(s) for s in sets])
    full = count > 0
    minima = np.zeros((len(sets), HASHES), dtype=np.uint64)
    members = np.concatenate(sets)
    begin = (np.cumsum(count) - count)[full]
    if len(begin):
        for k in range(HASHES):
            minima[full, k] = np.minimum.reduceat(members * _FACTORS[k] + _ADDENDS[k], begin)
    whole = np.zeros((2, len(sets)), dtype=np.uint64)
    for k, seed in enumerate((11, 13)) if len(begin) else ():
        whole[k, full] = np.add.reduceat(mix(members ^ np.uint64(seed)), begin)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + minima[:, k::BAND_ROWS])
    length = np.where(full, BANDS, 0)
    return pa.record_batch(
        [
            ids,
            pa.array(count.astype(np.int64)),
            pa.array(whole[0].view(np.int64)),
            pa.array(whole[1].view(np.int64)),
            pa.array([row.tobytes() for row in (minima >> np.uint64(56)).astype(np.uint8)], pa.binary()),
            pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(length)]).astype(np.int32), keys[full].reshape(-1).view(np.int64)
            ),
            pa.FixedSizeListArray.from_arrays(_parity(sets).reshape(-1), PARITY_WORDS).cast(pa.list_(pa.int64())),
        ],
        ["doc_id", "n_shingles", "set_a", "set_b", "minima", "bands", "parity"],
    )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in at least half their minima.

    At similarity 0.75 fewer agree with a probability below 1e-10.
    """
    for batch in batches:
        if len(batch):
            one, two = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint8).reshape(-1, HASHES) for k in (2, 3)
            )
            yield batch.filter(pa.array((one == two).mean(axis=1) >= 0.5)).select(["a", "b"])


def _linked(size: int, percent: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size), strict=True):
                common = len(np.intersect1d(one, two, assume_unique=True))
                union = len(one) + len(two) - common
                keep.append(union > 0 and 100 * common >= percent * union)
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return linked


def texts_of(docs: DataFrame, ids: DataFrame, scratch: Scratch) -> DataFrame:
    """The texts of the documents in ``ids``, so that all texts are shuffled once at most."""
    return scratch.save(docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")


def pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Give each pair of ``a`` and ``b`` the texts of both (``text_a``, ``text_b``)."""
    return pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )


def _confirm(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, scratch: Scratch, size: int, percent: int):
    """The pairs that reach the similarity, checked on signatures, then on full sets."""
    minima = sketches.select("doc_id", "minima")
    signed = pairs.join(minima.toDF("a", "minima_a"), "a").join(minima.toDF("b", "minima_b"), "b")
    likely = scratch.save(
        signed.select("a", "b", "minima_a", "minima_b").mapInArrow(_alike, "a long, b long"), "likely-pairs"
    )
    both = pair_texts(likely, texts).select("a", "b", "text_a", "text_b")
    links = both.mapInArrow(_linked(size, percent), "a long, b long")
    return scratch.save(links.toDF("u", "v"), "links")


def _buckets(sketches: DataFrame, copies: DataFrame, scratch: Scratch) -> DataFrame:
    """A row for each different set in each bucket that holds several, with the
    bucket's pivot: the set that shares most buckets with others, so that the
    middle of a group of copies is compared first."""
    alone = sketches.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    rows = alone.select(F.col("doc_id").alias("doc"), F.explode("bands").alias("bucket"))
    count = scratch.save(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    shared = scratch.save(rows.join(count, "bucket"), "buckets")
    weight = scratch.save(shared.groupBy("doc").agg(F.sum("n").alias("weight")), "weights")
    best = shared.join(weight, "doc").groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("doc")).alias("doc"))).alias("top"))
    pivots = scratch.save(best.select("bucket", (-F.col("top.doc")).alias("pivot")), "pivots")
    return scratch.save(shared.drop("n").join(pivots, "bucket"), "pivoted-buckets")


def _across(buckets: DataFrame, found: DataFrame, sketches: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """The pairs that share a bucket, but neither a pivot comparison nor a component.

    The parity bits drop most pairs below the similarity within the join.
    """
    labelled = buckets.join(found.toDF("doc", "component"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc")
    )
    several = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    several = scratch.save(several.where("low <> high").select("bucket"), "open-buckets")
    rows = labelled.where("doc <> pivot").join(several, "bucket")
    rows = rows.join(sketches.select(F.col("doc_id").alias("doc"), "n_shingles", "parity"), "doc")
    rows = scratch.save(rows.select("bucket", "doc", "component", "n_shingles", "parity"), "open-rows")
    differ = " + ".join(f"bit_count(x.parity[{k}] ^ y.parity[{k}])" for k in range(PARITY_WORDS))
    # A union of u and d members not in common reach the percentage if 100 d <= (100 - percent) u, with 2 u = sizes + d.
    alike = f"({100 + percent}) * ({differ}) <= {100 - percent} * (x.n_shingles + y.n_shingles)"
    return (
        rows.alias("x")
        .join(rows.alias("y"), F.expr(f"x.bucket = y.bucket and x.doc < y.doc and x.component <> y.component and {alike}"))
        .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links) and ``kept`` (whether that is the
    document itself). A text of fewer words is one shingle. Texts without words,
    empty or null, link with nothing. Rows without a doc_id are left out; rows
    that repeat a doc_id count as one document. No rows give no rows.

    Equal sets are joined before anything is compared. In each bucket only the
    pivot is compared with the rest; pairs that this leaves in different
    components are then compared too, so that no link is lost.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.save(docs.mapInArrow(_sketches(words), SKETCH), "sketches")
        copies = scratch.save(
            sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "copies"
        )
        buckets = _buckets(sketches, copies, scratch)
        texts = texts_of(docs, buckets.select(F.col("doc").alias("doc_id")), scratch)
        pairs = buckets.where("doc <> pivot").select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b"))
        links = _confirm(pairs.distinct(), sketches, texts, scratch, words, percent)
        found = components(links, scratch)
        more = _confirm(_across(buckets, found, sketches, scratch, percent), sketches, texts, scratch, words, percent)
        if not more.isEmpty():
            found = components(links.unionAll(more), scratch)
        own = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(copies, ["set_a", "set_b"], "left")
        own = own.join(found.toDF("first", "component"), "first", "left")
        component = F.coalesce("component", "first", "doc_id")
        return scratch.save(
            own.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")),
            "near-duplicates",
            last=True,
        )
