"""Quality counts against plain ones, decoding against all labellings, held-out accuracy."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np

from bidwatch.llm.quality import decode, quality_verdicts, train_field
from tests.conftest import data_root

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORDS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w in windows if windows.count(w) > 1}
    repeated = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts(spark):
    rng = random.Random(4)
    signs = ["a", "b", "é", "漢", "#x", " ", " ", "\n", "\t", "|", "\r\n", "\x1c", "\xa0"]
    texts = [None, "", "\n", " \n \n", "a", "a\na", "a \na", "a b c a b c", "x " * 60, "word\n" * 70]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(300))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    rows = quality_verdicts(docs, train_field(docs, spark.createDataFrame([], "doc_id long, quality int"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == plain(texts[r.doc_id]), repr(texts[r.doc_id])
        assert r.kept == (not r.base_failed)


def value(labels, scores, stay):
    return scores @ np.array(labels) + stay * sum(a == b for a, b in itertools.pairwise(labels))


def test_decoding_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    for n in range(1, 9):
        for stay in (0.0, 0.7, 3.0):
            scores = rng.normal(size=n)
            every = [value(y, scores, stay) for y in itertools.product([0, 1], repeat=n)]
            assert np.isclose(value(decode(scores, stay), scores, stay), max(every))


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    field = train_field(docs, labels.where("doc_id % 2 = 0"))
    rows = quality_verdicts(docs, field).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    right = sum(r.kept == (r.quality == 1) for r in rows)
    good = [r.kept for r in rows if r.quality == 1]
    assert right >= 0.95 * len(rows) and sum(good) >= 0.98 * len(good)
