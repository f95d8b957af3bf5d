"""Joined spans: repeated ones are put together before a document's spans are sorted."""

from __future__ import annotations

import random

import pytest

from bidwatch.llm.neighbours import joined_spans, shared_keys
from bidwatch.session import Scratch


def test_repeated_spans_are_combined_first(spark):
    rows = [(1, 5, 50 + k % 3, k) for k in range(1, 200)] + [(1, 52, 60, 9), (1, 61, 70, 7), (2, 5, 9, 2)]
    found = joined_spans(spark.createDataFrame(rows, "doc long, start long, stop long, first_doc long"))
    assert {(r.doc, r.start, r.stop, r.first_doc) for r in found.collect()} == {(1, 5, 60, 1), (1, 61, 70, 7), (2, 5, 9, 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.rindex("Window")


@pytest.mark.parametrize("batch", ["3", "1000"])
def test_shared_keys_across_batches_and_partitions(spark, batch):
    rng = random.Random(6)
    rows = [(key, rng.randrange(9), place) for place in range(900) for key in [rng.choice([-5, -5, 7, 7, *range(400)])]]
    rows += [(1000, 3, place) for place in range(50)]
    conf = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled"
    before = [spark.conf.get(name) for name in conf]
    try:
        for name, value in zip(conf, (batch, "false"), strict=True):
            spark.conf.set(name, value)
        with Scratch(spark) as scratch:
            found = shared_keys(spark.createDataFrame(rows, "key long, doc long, place long"), scratch, "keys").collect()
    finally:
        for name, value in zip(conf, before, strict=True):
            spark.conf.set(name, value)
    docs = {}
    for key, doc, place in rows:
        docs.setdefault(key, []).append((doc, place))
    want = [(key, *at, *min(every)) for key, every in docs.items() if len({doc for doc, _ in every}) > 1 for at in every]
    assert sorted(map(tuple, found)) == sorted(want)
