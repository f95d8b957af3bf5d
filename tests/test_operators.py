"""Operators on small rows built here, including odd ones (NULLs, ties, repeats)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidwatch.operators import  imputation, profiling, selection, sequence, summaries


def test_chi2_uses_class_sums(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (3.0, 0.0), (10.0, 1.0)], "x double, outcome double")
    row = selection.chi2_scores(df, ["x"], "outcome").first()
    assert row.score == pytest.approx(12.0)


def test_chi2_all_zero_feature_is_null(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0)], "x double, outcome double")
    assert selection.chi2_scores(df, ["x"], "outcome").first().score is None


def test_stratified_folds_example(spark):
    rows = [(f"a{i}", 0.0) for i in range(6)] + [(f"b{i}", 1.0) for i in range(6)]
    df = spark.createDataFrame(rows, "k string, y double")
    got = {r.k: r.fold for r in selection.stratified_folds(df, "k", "y", 4).collect()}
    assert [got[f"a{i}"] for i in range(6)] == [0, 0, 1, 1, 2, 3]
    assert [got[f"b{i}"] for i in range(6)] == [0, 1, 2, 2, 3, 3]


def test_global_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    vals = sorted(r.v for r in imputation.fill_global_median(df, ["v"]).collect())
    assert vals == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_group_mean_fill_keeps_all_missing_class(spark):
    df = spark.createDataFrame([(0.0, None), (0.0, None), (1.0, 4.0), (1.0, None)], "y double, v double")
    got = sorted((r.y, r.v) for r in imputation.fill_group_mean(df, ["v"], "y").collect())
    assert got == [(0.0, None), (0.0, None), (1.0, 4.0), (1.0, 4.0)]


def test_exact_median_with_compressed_sketch(spark):
    """A small sketch accuracy forces the bracket path; ties and large values included."""
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.integers(0, 50, 4000), rng.integers(0, 10**15, 3001)]) + 1_770_000_000_000_000_000
    df = spark.createDataFrame([("k", int(v)) for v in vals], "g string, v long")
    got = summaries.grouped_median(df, ["g"], "v", accuracy=100).first().median
    assert got == pytest.approx(float(np.median(vals.astype(object))), rel=1e-15)


def test_log_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (2.0,), (7.0,), (100.0,)], "x double")
    rows = {r.bin: r.n for r in profiling.log_histogram(df, "x").collect()}
    assert len(rows) == 50
    assert {b: n for b, n in rows.items() if n} == {0: 1, 7: 1, 21: 1, 49: 1}


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 1.0, 1.0), (3.0, 4.0, 1.0)], "x double, y double, z double")
    got = {(r.feature_a, r.feature_b): r.r for r in profiling.correlation_table(df, ["x", "y", "z"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.654654, abs=1e-6)
    assert got[("x", "z")] is None and got[("z", "z")] is None
    assert got[("x", "x")] == pytest.approx(1.0)


def test_gap_buckets_equal_plain_window(spark):
    """Bucketed lags equal an unpartitioned lag, across bucket edges and ties."""
    rng = np.random.default_rng(2)
    rows = [(int(i), f"g{int(rng.integers(0, 3))}", int(t)) for i, t in enumerate(rng.integers(0, 500, 400))]
    df = spark.createDataFrame(rows, "id long, g string, t long")
    got = sequence.gap_to_previous(df, ["g"], "t", ["t", "id"], 7, "gap")
    from pyspark.sql import Window

    want = df.withColumn("gap", F.col("t") - F.lag("t").over(Window.partitionBy("g").orderBy("t", "id")))
    a = {r.id: r.gap for r in got.collect()}
    b = {r.id: r.gap for r in want.collect()}
    assert a == b


def test_entropy_shares_ignore_missing_values(spark):
    from bidwatch.operators.entropy import entropy

    df = spark.createDataFrame([("b", "i3"), ("b", "i3"), ("b", None), ("c", None)], "k string, ip string")
    got = {r.k: r.e for r in entropy(df, "k", "ip", "e").collect()}
    p = 2 / 3
    assert got["b"] == pytest.approx(-p * math.log2(p))
    assert got["c"] == 0.0
