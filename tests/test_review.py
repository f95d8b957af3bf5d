"""Reports for reviewers against their reference SQL and a small example."""

from __future__ import annotations

import os

import pytest

from bidwatch.plans import review, review_sql
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (review.auctions_won_by_bots_job, review_sql.AUCTIONS_WON_BY_BOTS, ["auction"]),
    (review.feature_standing_job, review_sql.FEATURE_STANDING, ["bidder_id", "feature"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, key):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, key, rel=1e-12, abs_tol=1e-12)


def test_standing_of_made_up_bidders(spark):
    known = [("a", 0.0, 1.0), ("b", 0.0, 3.0), ("c", 0.0, 3.0), ("d", 0.0, 8.0), ("e", 0.0, None), ("f", 0.0, float("nan"))]
    labelled = spark.createDataFrame(known, "bidder_id string, outcome double, x double")
    asked = [("g", 3.0), ("h", 9.0), ("i", 0.0), ("j", None), ("k", float("nan"))]
    got = review.feature_standing(labelled, spark.createDataFrame(asked, "bidder_id string, x double")).collect()
    assert {r.bidder_id: (r.value, r.people_share, r.bot_share) for r in got} == {
        "g": (3.0, 0.5, None), "h": (9.0, 1.0, None), "i": (0.0, 0.0, None), "j": (None, None, None), "k": (None, None, None),
    }
