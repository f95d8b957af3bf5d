"""The source mix: targets by repeated resharing, exact amounts, even spread."""

from __future__ import annotations

import math
import random

from bidwatch.llm.mixing import mix_sources
from bidwatch.session import Scratch


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share by weight, cut at twice the size, reshare the rest until nothing is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in open_}
        for s in above:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def test_amounts_and_spread(spark):
    rng = random.Random(3)
    names = ["a", "B", "é", "zz", None, "hot"]
    rows = [(k, "w " * rng.randrange(0, 400), names[min(5, rng.randrange(9))], 9) for k in range(600)]
    rows += [(700, None, "a", 1), (701, "", "only empty", 1), (None, "x y", "a", 1), (5, rows[5][1], rows[5][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    with Scratch(spark) as scratch:
        taken, mix = mix_sources(docs, scratch, block=64)
    got, pieces = taken.collect(), mix.collect()
    assert len(got) == len(rows)
    target = plain_targets(sizes)
    source_of = {k: s for k, _, s, _ in rows}
    amount = dict.fromkeys(sizes, 0)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        assert r.source_size == sizes[source_of[r.doc_id]] if r.doc_id is not None else sizes["a"]
        assert abs(r.target - target[source_of.get(r.doc_id, "a")]) < 1e-6 * (1 + r.target)
        amount[source_of.get(r.doc_id, "a")] += r.taken
    assert all(abs(amount[s] - target[s]) < 1 for s in sizes)
    last = max(p.slot for p in pieces)
    early = sum(p.words for p in pieces if p.slot <= last / 4 and source_of.get(p.doc_id) == "hot")
    # A golden-ratio sequence strays from even shares by about the logarithm of its length, in blocks.
    assert abs(early - amount["hot"] / 4) < math.log2(last) * 64
    with Scratch(spark) as scratch:
        again, _ = mix_sources(docs.repartition(7), scratch, block=64)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_no_rows(spark):
    with Scratch(spark) as scratch:
        taken, mix = mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"), scratch)
    assert taken.count() == mix.count() == 0
