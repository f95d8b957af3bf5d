"""Model jobs: forest node-table scoring against MLlib, and the laws of the scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from bidwatch.plans import models, snapshots
from bidwatch.sources.csv_io import replace_csv


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return models.prepare_job(spark, sf001)


def _best_single_feature_auc(spark, sf001, features):
    aucs = snapshots.feature_auc(snapshots.tables.features_train(spark, sf001)).where(F.col("feature").isin(features))
    return max(r.auc for r in aucs.collect() if r.auc is not None)


def test_boosting_laws(spark, sf001, inputs, tmp_path):
    search = models.MODELS["ada_boost"].search(inputs)
    assert search.table.count() == 10 and search.table.where("chosen").count() == 1
    model, (name, params, cv_auc, training_auc) = models.tuned_model(inputs, "ada_boost")
    assert name == "ada_boost" and params == f"n_estimators={len(model.fitted())}" and 0.5 < cv_auc <= 1
    assert training_auc >= _best_single_feature_auc(spark, sf001, inputs.features)
    test = models.write_scores(inputs, model, "ada_boost", str(tmp_path / "out")).collect()
    assert len(test) == inputs.test.count() and all(0.0 <= r.prediction <= 1.0 for r in test)


def test_failed_job_keeps_earlier_predictions(spark, tmp_path):
    out = str(tmp_path / "scores")
    replace_csv(spark.range(3), out)
    with pytest.raises(Exception, match="made up"):
        replace_csv(spark.range(3).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), out)
    assert spark.read.csv(out, header=True).count() == 3
    replace_csv(spark.range(2), out)
    assert spark.read.csv(out, header=True).count() == 2


def test_season_scores_read_a_stored_log(spark, tmp_path, monkeypatch):
    """Every feature reads the log, so the job cleans it once and hands on a stored copy."""
    bids = [(i, "b1", "a1", "toys", "phone", i * 10**9, "us", "1.1.1.1", "u") for i in (1, 2, 2)]
    tables = {
        "bid_log": (bids, "bid_id long, bidder_id string, auction string, merchandise string, device string, time long, country string, ip string, url string"),
        "bidder_train": ([("b1", "p", "x", 1.0)], "bidder_id string, payment_account string, address string, outcome double"),
        "bidder_test": ([("b2", "p", "x")], "bidder_id string, payment_account string, address string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(models, "write_season_scores", lambda log, *rosters: (log, None))
    log = models.season_bot_scores_job(spark, str(tmp_path))
    assert log.count() == 2 and not [path for path in log.inputFiles() if "bid_log.parquet" in path]
