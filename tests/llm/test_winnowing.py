"""Fingerprints against a plain search for each window's smallest hash."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bidwatch.llm.winnowing import PLACE, document_fingerprints, fingerprint, likeness


def made_up_text(rng, n, kinds):
    """Invented words, few kinds of them so that grams recur."""
    return "".join(f"w{rng.randrange(kinds)}" + rng.choice([" ", "\n", " \t"]) for _ in range(n))


@pytest.mark.parametrize("gram,window", [(5, 8), (2, 5), (1, 1), (3, 7)])
def test_keeps_each_windows_minimum(spark, gram, window):
    rng = random.Random(gram)
    rows = [(n, made_up_text(rng, n, rng.choice([1, 3, 50]))) for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - gram, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(gram))),
    )
    words = docs.withColumn("words", F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " "))
    hashes = {r.doc_id: r.grams for r in words.select("doc_id", grams.alias("grams")).collect()}
    for row in document_fingerprints(docs, gram, window).collect():
        every, kept = hashes[row.doc_id], set()
        for at in range(max(1, len(every) - window + 1)):
            places = range(at, min(at + window, len(every)))
            kept.add(min(places, key=lambda i: (every[i] & ~PLACE, -i)))
        want = {(every[i], i) for i in kept} if row.doc_id else set()
        assert {tuple(entry) for entry in row.fingerprint} == want
        assert len(row.fingerprint) == len(want)


def test_shared_passages_share_a_hash(spark):
    rng = random.Random(2)
    rows = []
    for key in range(50):
        passage = made_up_text(rng, 12, 10**6)
        rows.append((key, *(made_up_text(rng, rng.randrange(40), 10**6) + passage + made_up_text(rng, 9, 10**6) for _ in "ab")))
    pairs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    alike = pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"))
    assert alike.where("near > 0").count() == 50


def test_likeness(spark):
    texts = ["", None, " \n", "One", "one two three four five six", "ONE\ttwo  three four five six ", "x " * 99]
    rows = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    near = likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")
    for row in rows.select("a", "b", near).collect():
        one, other = ((t or "").lower().split() for t in (row.a, row.b))
        assert row.near == float(one == other)


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a b", 1), (1, None, 2), (1, None, 2)], "doc_id long, text string, fingerprint int")
    found = document_fingerprints(rows).collect()
    assert sorted(len(r.fingerprint) for r in found) == [0, 0, 1]
    assert document_fingerprints(rows.limit(0)).count() == 0
