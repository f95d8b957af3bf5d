"""Severity grades on held-out documents, and of odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from bidwatch.llm.toxicity import fit_ordinal, toxicity, train_severity
from tests.conftest import data_root


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train_severity(docs, labels.where("doc_id % 2 = 0"))
    truth = labels.where("doc_id % 2 = 1").select("doc_id", F.col("toxic").alias("label"))
    rows = toxicity(docs, model).join(truth, "doc_id").collect()
    caught, clean = [r.toxic for r in rows if r.label == 1], [not r.toxic for r in rows if r.label == 0]
    assert sum(caught) >= 0.85 * len(caught) and sum(clean) >= 0.99 * len(clean)


def test_grades_of_made_up_features():
    rng = np.random.default_rng(0)
    texts = [np.unique(rng.integers(0, 50, 12)).astype(np.int32) for _ in range(3000)]
    strength = np.array([np.isin(t, range(5)).sum() for t in texts])
    grades = np.minimum(strength, 3)
    model = fit_ordinal(texts[:2000], grades[:2000])
    assert (np.diff(model.thresholds) > 0).all()
    sums = np.array([model.weights[t].sum() for t in texts[2000:]])
    assert ((model.above(sums) >= 0.5).sum(axis=1) == grades[2000:]).mean() > 0.95


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "ä !!", 5), (3, "x" * 9000, 5)], "doc_id long, text string, severity int")
    rows = toxicity(docs, train_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))).collect()
    assert [(r.doc_id, r.grade, r.toxic) for r in rows] == [(1, 0, False), (2, 0, False), (3, 0, False), (3, 0, False)]
