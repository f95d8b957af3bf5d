"""Shared passages against a count of all word windows."""

from __future__ import annotations

import random

from bidwatch.llm.suffixes import shared_passages
from bidwatch.session import Scratch


def plain(rows, size):
    """Words of each document in windows that another document has, and the smallest such document."""
    where = {}
    for key, text in rows:
        words = (text or "").lower().split()
        for i in range(len(words) - size + 1):
            where.setdefault(tuple(words[i : i + size]), set()).add((key, i))
    covered = {}
    for places in where.values():
        if len({key for key, _ in places}) > 1:
            for key, i in places:
                covered.setdefault(key, set()).update(range(i, i + size))
    return covered


def made_up_rows(seed=8):
    """Invented texts that share passages of many lengths, some cut at the texts' ends."""
    rng = random.Random(seed)
    passages = [[f"p{k}w{i}" for i in range(rng.randrange(8, 60))] for k in range(12)]
    rows = []
    for key in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            words += [f"u{rng.randrange(10**9)}" for _ in range(rng.randrange(30))]
            part = rng.choice(passages)
            words += part[rng.randrange(3) : len(part) - rng.randrange(3)]
        rows.append((key, " ".join(words)))
    return rows + [(90, None), (91, ""), (92, "same " * 200), (93, "Same\n" * 90), (94, "once " + "x y " * 60)]


def test_same_words_as_all_windows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows] + [(None, rows[0][1], 1), (*rows[3], 1)], "doc_id long, text string, place int")
    with Scratch(spark) as scratch:
        found = shared_passages(docs, scratch, words=20, prefix=10).collect()
    covered = {}
    for r in found:
        assert r.n_words >= 20 and r.first_doc_id <= r.doc_id
        covered.setdefault(r.doc_id, set()).update(range(r.start_word, r.start_word + r.n_words))
    assert covered == plain(rows, 20)


def test_no_rows(spark):
    with Scratch(spark) as scratch:
        assert shared_passages(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
