"""The corpus pipeline on odd rows: every stage keeps what it should, with all columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, slot int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A labels table and one benchmark question, made up for the test."""
    path = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(1)
    labels = [(k, k % 2, 0) for k in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    question = " ".join(f"q{rng.randrange(9999)}x" for _ in range(30))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, question


def rows(question):
    """Invented documents: clean ones, labelled junk, copies, a shared passage, a leak and odd ones."""
    rng = random.Random(2)
    prose = lambda n: " ".join(f"w{rng.randrange(10**8)}" + "." * (i % 9 == 8) for i in range(n)) + "."
    junk = lambda n: " ".join(f"j{rng.randrange(10**8)}&&&" for _ in range(n))
    found = [(k, "\n".join([prose(40), prose(40)]) if k % 2 else "\n".join([junk(40), junk(40)])) for k in range(100, 160)]
    copy, passage = prose(120), prose(70)
    found += [(1, copy), (2, copy), (3, "more " + copy), (4, prose(60) + "\n" + passage), (5, passage + "\n" + prose(60))]
    found += [(6, prose(50) + "\n" + question), (7, None), (8, ""), (9, "short"), (None, prose(80)), (10, prose(20000))]
    return [(k, t, None, None if k == 10 else "s", len(t or ""), True, 1) for k, t in found]


def test_stages(spark, folder):
    path, question = folder
    docs = spark.createDataFrame(rows(question), SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, path)
        assert docs.columns[: len(before)] == before
        left[name] = {r.doc_id: r for r in docs.collect()}
    good = {1, 2, 3, 4, 5, 6, 10, None, *range(101, 160, 2)}
    assert set(left["quality rules"]) == good
    assert set(left["near duplicates"]) == good - {2, 3}
    assert set(left["shared passages"]) == good - {2, 3}
    texts = {k: r.text for k, r in left["shared passages"].items()}
    assert len(texts[4].split()) == 130 and 55 <= len(texts[5].split()) <= 75
    assert left["shared passages"][5].n_chars == len(texts[5])
    assert set(left["benchmark leaks"]) == good - {2, 3, 6}
    assert left["source mix"] and all(r.taken > 0 for r in left["source mix"].values())


def test_mix_keeps_rows_without_an_id(spark, folder):
    rows = [(None, "some words of a text", None, "s", 20, True, 1), (1, "other words of a text", None, "s", 21, True, 1)]
    mix = corpus_pipeline.source_mix(spark, spark.createDataFrame(rows, SCHEMA), folder[0])
    assert {r.doc_id for r in mix.collect()} == {None, 1}


def test_mix_replaces_columns_of_its_names(spark, folder):
    rows = [(1, "some words of a text", None, "s", 20, True, 1), (2, "other words of a text", None, "s", 21, True, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    named = docs.selectExpr("*", "'x' as taken", "'y' as first_slot")
    mix = corpus_pipeline.source_mix(spark, named, folder[0])
    assert mix.columns == [*docs.columns, "first_slot", "taken"]
    assert sorted(mix.collect()) == sorted(corpus_pipeline.source_mix(spark, docs, folder[0]).collect())


def test_no_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder[0])
        assert docs.count() == 0
