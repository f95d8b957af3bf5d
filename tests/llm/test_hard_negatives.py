"""Hard negatives against a sort of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from bidwatch.llm import hard_negatives as module
from bidwatch.llm.hard_negatives import hard_negatives
from bidwatch.session import Scratch

SCHEMA = "vec_id long, embedding array<float>, label int, positive_id string"


def plain(rows, every):
    """All rows in order of their scores, filtered for each anchor and positive."""
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label, _ in rows}
    found = set()
    for anchor, (label, own) in rows.items():
        if anchor % every:
            continue
        scores = {i: sum(a * b for a, b in zip(own, v, strict=False)) for i, (_, v) in rows.items()}
        order = sorted(rows, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if rows[i][0] == label and i != anchor][:5]:
            top = scores[positive]
            fits = [i for i in order if rows[i][0] != label and 50 * top <= 100 * scores[i] <= 95 * top]
            found.update((anchor, positive, k + 1, i, top, scores[i]) for k, i in enumerate(fits[:3]))
    return found


def made_up_rows(seed, n, dims, near):
    """Invented vectors around a few centres, coarse so that scores tie."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    return [
        (i, [round(c + rng.gauss(0, near), 1) for c in rng.choice(centres)], rng.choice([0, 0, 1, 2, 7]), "x")
        for i in range(n)
    ]


def found(spark, rows, every=10):
    with Scratch(spark) as scratch:
        out = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, scratch).collect()
    assert len(out) == len(set(out))
    return {tuple(r) for r in out}


def test_same_rows_as_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAST_CELLS", 2)
    rows = made_up_rows(1, 700, 5, 0.3)
    assert found(spark, rows) == plain(rows, 10)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAST_CELLS", 2)
    rows = made_up_rows(2, 60, 3, 1) + [(100, [0.5, 0.5], 1, "x"), (110, [], 1, "x"), (120, [-1.0, 0.0, 2.0], 5, "x")]
    odd = [(None, [1.0], 1, "x"), (200, None, 1, "x"), (210, [1.0, None], 1, "x"), (220, [1.0], None, "x"), (230, [math.nan], 1, "x")]
    assert found(spark, rows + odd + [(240, [math.inf], 1, "x")] + rows[:20]) == plain(rows, 10)
    assert found(spark, []) == set() and found(spark, odd) == set()


def test_search_skips_boxes_that_cannot_hold_better_rows():
    rng = np.random.default_rng(5)
    near = np.repeat(np.eye(64) * 100, 64, axis=0) + rng.integers(0, 3, (4096, 64))
    labels = np.zeros(4096, dtype=np.int64)
    order = module.tiled_order(labels, near, 512)
    tree = module.Tree(np.arange(4096)[order], labels, near[order])
    looked = []
    search = module.Search(np.array([-1]), labels[:1], near[:1], np.full((1, 1), -np.inf), np.full((1, 1), np.inf), 5, True)
    take = search._take
    search._take = lambda rows, tree, leaf: (looked.append(leaf), take(rows, tree, leaf))
    search.visit(tree)
    assert search.found[0, 0].tolist() == sorted(range(4096), key=lambda i: (-(near[i] @ near[0]), i))[:5]
    assert len(looked) < 16
