"""Roster and feature-table queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from bidwatch.plans import handoff, rosters, rosters_sql, snapshots, snapshots_sql
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (rosters.bid_log_clean_job, rosters_sql.BID_LOG_CLEAN, ["bid_id"], 1e-12),
    (rosters.bid_log_quarantine_job, rosters_sql.BID_LOG_QUARANTINE, ["bid_id"], 1e-12),
    (rosters.train_roster_clean_job, rosters_sql.TRAIN_ROSTER_CLEAN, ["bidder_id"], 1e-12),
    (rosters.train_roster_rejects_job, rosters_sql.TRAIN_ROSTER_REJECTS, ["bidder_id"], 1e-12),
    (handoff.csv_bid_log_job, rosters_sql.BID_LOG_CLEAN, ["bid_id"], 1e-12),
    (rosters.test_roster_clean_job, rosters_sql.TEST_ROSTER_CLEAN, ["bidder_id"], 1e-12),
    (rosters.roster_coverage_job, rosters_sql.ROSTER_COVERAGE, ["cohort"], 1e-12),
    (rosters.bidder_activity_job, rosters_sql.BIDDER_ACTIVITY, ["bidder_id", "roster"], 1e-12),
    (rosters.merchandise_bot_share_job, rosters_sql.MERCHANDISE_BOT_SHARE, ["merchandise"], 1e-12),
    (snapshots.impute_class_mean_job, snapshots_sql.IMPUTE_CLASS_MEAN, ["bidder_id"], 1e-9),
    (snapshots.impute_test_mean_job, snapshots_sql.IMPUTE_TEST_MEAN, ["bidder_id"], 1e-9),
    (snapshots.impute_class_median_job, snapshots_sql.IMPUTE_CLASS_MEDIAN, ["bidder_id"], 1e-9),
    (snapshots.impute_test_median_job, snapshots_sql.IMPUTE_TEST_MEDIAN, ["bidder_id"], 1e-9),
    (snapshots.class_means_job, snapshots_sql.CLASS_MEANS, ["outcome", "feature"], 1e-9),
    (snapshots.chi2_scores_job, snapshots_sql.CHI2_SCORES, ["feature"], 1e-6),
    (snapshots.top_k_features_job, snapshots_sql.TOP_K_FEATURES, ["feature"], 1e-6),
    (snapshots.dropped_features_job, snapshots_sql.DROPPED_FEATURES, ["feature"], 1e-6),
    (snapshots.feature_selection_report_job, snapshots_sql.FEATURE_SELECTION_REPORT, ["feature"], 1e-6),
    (snapshots.select_k_best_job, snapshots_sql.SELECT_K_BEST, ["split", "bidder_id", "feature"], 1e-9),
    (snapshots.feature_auc_job, snapshots_sql.FEATURE_AUC, ["feature"], 1e-12),
    (snapshots.stratified_folds_job, snapshots_sql.STRATIFIED_FOLDS, ["bidder_id"], 1e-12),
    (snapshots.class_profile_job, snapshots_sql.CLASS_PROFILE, ["outcome", "feature", "bin"], 1e-9),
    (snapshots.feature_correlation_job, snapshots_sql.FEATURE_CORRELATION, ["feature_a", "feature_b"], 1e-6),
    (snapshots.feature_table_checks_job, snapshots_sql.FEATURE_TABLE_CHECKS, ["table_name", "feature"], 1e-12),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, key, rel):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, key, rel=rel, abs_tol=1e-6)
