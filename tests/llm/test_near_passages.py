"""Nearly shared passages: the tree against all subsequences, and planted passages."""

from __future__ import annotations

import random

import numpy as np

from bidwatch.llm.near_passages import compact_windows, cut_passages, near_passages
from bidwatch.session import Scratch


def test_windows_hold_every_long_subsequence_once():
    rng = np.random.default_rng(2)
    for n in (3, 7, 8, 30, 60):
        values = rng.permutation(n).astype(np.uint64) << np.uint64(40)
        found = compact_windows(values, np.array([0, n]), 1, 7)
        for i in range(n):
            for j in range(i + 7, n + 1):
                least = i + int(np.argmin(values[i:j]))
                holding = [row for row in found if row[1] == least and row[2] <= i and j <= row[3]]
                assert len(holding) == 1


def test_planted_passages(spark):
    """Texts made up of random words; some share a passage with a few words changed."""
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage, line = fresh(80), fresh(12)
    edited = [f"x{i}" if i in (20, 60) else w for i, w in enumerate(passage)]
    short = fresh(40)
    rows = [
        (1, fresh(100) + passage + fresh(70)), (2, fresh(30) + edited + fresh(200)), (3, fresh(300)), (4, passage), (5, short + fresh(90)),
        (6, fresh(60) + short), (7, fresh(10)), (8, ["same"] * 300), (9, []),
    ]
    rows += [(k, fresh(40) + line + fresh(40)) for k in range(10, 60)]
    docs = [(k, " ".join(words), 0) for k, words in rows] + [(80, None, 0), (None, " ".join(passage), 0), (4, " ".join(passage), 0)]
    with Scratch(spark) as scratch:
        found = near_passages(spark.createDataFrame(docs, "doc_id long, text string, place int"), scratch).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(got) and set(got) == {1, 2, 4}
    for key, start in ((1, 100), (2, 30), (4, 0)):
        assert abs(got[key].start_word - start) <= 8 and abs(got[key].n_words - 80) <= 16 and got[key].first_doc_id == 1


def test_passages_around_a_common_phrase(spark):
    """Texts made up of random words: phrases that many have are half of passages that only two have each."""
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    phrases = [fresh(25) for _ in range(10)]
    rows = [(k, fresh(40) + phrases[k % 10] + fresh(40)) for k in range(60)]
    for k in range(100, 300, 2):
        passage = fresh(13) + phrases[k // 2 % 10] + fresh(12)
        rows += [(k, fresh(40) + passage + fresh(40)), (k + 1, fresh(60) + passage + fresh(20))]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in rows], "doc_id long, text string")
    with Scratch(spark) as scratch:
        got = {r.doc_id: r.first_doc_id for r in near_passages(docs, scratch).collect()}
    assert got == {k: k - k % 2 for k in range(100, 300)}


def test_cut_leaves_one_copy_of_chained_passages(spark):
    """Random words: document 2 has a passage of 1 and one of 3, side by side or overlapping."""
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    for overlap in (0, 20):
        both = fresh(160 - overlap)
        texts = {1: fresh(60) + both[:80], 2: fresh(70) + both + fresh(60), 3: both[-80:] + fresh(90)}
        docs = spark.createDataFrame([(k, " ".join(words)) for k, words in texts.items()], "doc_id long, text string")
        with Scratch(spark) as scratch:
            left = {r.doc_id: r.text.split() for r in cut_passages(docs, near_passages(docs, scratch, repeats=True)).collect()}
        assert set().union(*left.values()) == set().union(*texts.values())
        assert len(left[1]) == 140 and len(left[2]) <= 215 - overlap and len(left[3]) <= 95 + overlap


def test_no_rows(spark):
    with Scratch(spark) as scratch:
        assert near_passages(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
