"""Bid-log queries against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from bidwatch.plans import bids, bids_sql
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    ("bid_counts", bids_sql.BID_COUNTS, ["bidder_id"], 1e-12),
    ("merchandise_values", bids_sql.MERCHANDISE_VALUES, ["merchandise"], 1e-12),
    ("merchandise_flags", bids_sql.MERCHANDISE_FLAGS, ["bidder_id", "merchandise"], 1e-12),
    ("distinct_counts", bids_sql.DISTINCT_COUNTS, ["bidder_id"], 1e-12),
    ("bidder_auction_counts", bids_sql.BIDDER_AUCTION_COUNTS, ["bidder_id", "auction"], 1e-12),
    ("mean_bids_per_auction", bids_sql.MEAN_BIDS_PER_AUCTION, ["bidder_id"], 1e-12),
    ("last_bid_per_auction", bids_sql.LAST_BID_PER_AUCTION, ["auction"], 1e-12),
    ("auctions_won", bids_sql.AUCTIONS_WON, ["bidder_id"], 1e-12),
    ("auction_summary", bids_sql.AUCTION_SUMMARY, ["auction"], 1e-12),
    ("response_times", bids_sql.RESPONSE_TIMES, ["bid_id"], 1e-12),
    ("consecutive_gaps", bids_sql.CONSECUTIVE_GAPS, ["bid_id"], 1e-12),
    ("response_time_stats", bids_sql.RESPONSE_TIME_STATS, ["bidder_id"], 1e-9),
    ("consecutive_gap_stats", bids_sql.CONSECUTIVE_GAP_STATS, ["bidder_id"], 1e-9),
    ("ip_shares", bids_sql.IP_SHARES, ["bidder_id", "ip"], 1e-12),
    ("ip_entropy", bids_sql.IP_ENTROPY, ["bidder_id"], 1e-9),
    ("url_entropy", bids_sql.URL_ENTROPY, ["bidder_id"], 1e-9),
    ("bids_per_auction_stats", bids_sql.BIDS_PER_AUCTION_STATS, ["bidder_id"], 1e-9),
    ("bid_time_stats", bids_sql.BID_TIME_STATS, ["bidder_id"], 1e-9),
    ("ordered_bid_log", bids_sql.ORDERED_BID_LOG, ["bid_id"], 1e-12),
    ("log_histogram", bids_sql.LOG_HISTOGRAM, ["bin"], 1e-9),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key,rel", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, key, rel):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(bids, name + "_job")(spark, data_dir)
    assert_same(df, duck(data_dir), sql, key, rel=rel, abs_tol=1e-6)
