"""The bidder feature table on a hand-made log, and the streams against batch answers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bidwatch.plans import bids, features, tables
from bidwatch.sources.bid_log import BID_LOG_SCHEMA, clean_bid_log
from tests.conftest import data_root

# A made-up log: ties, a missing country (bid 4), a missing IP (bid 9),
# two bids of one bidder at one time (7 and 8), a one-bid bidder (C).
LOG = [
    (1, "A", "x", "mobile", "d1", 10, "us", "i1", "u1"),
    (2, "B", "x", "jewelry", "d2", 14, "in", "i3", "u3"),
    (3, "A", "x", "mobile", "d1", 20, "us", "i2", "u1"),
    (4, "B", "x", "jewelry", "d2", 23, None, "i3", "u4"),
    (5, "B", "y", "jewelry", "d2", 25, "in", "i3", "u3"),
    (6, "B", "x", "jewelry", "d2", 28, "in", "i3", "u3"),
    (7, "A", "y", "home goods", "d1", 30, "us", "i2", "u2"),
    (8, "A", "x", "mobile", "d3", 30, "de", "i1", "u1"),
    (9, "B", "y", "jewelry", "d2", 30, "in", None, "u4"),
    (10, "C", "z", "mobile", "d4", 40, "fr", "i4", "u5"),
]
ROSTER = [("A", "pa", "aa", 1.0), ("B", "pb", "ab", 0.0), ("C", "pc", "ac", 0.0), ("D", "pd", "ad", 0.0), ("E", "pe", "ae", 1.0)]


@pytest.fixture(scope="module")
def table(spark):
    log = spark.createDataFrame(LOG, BID_LOG_SCHEMA)
    roster = spark.createDataFrame(ROSTER, "bidder_id string, payment_account string, address string, outcome double")
    out = features.bidder_features(log, roster, labelled=True, bucket_width=7)
    return {r.bidder_id: r.asDict() for r in out.collect()}


def test_counts_and_flags(table):
    a, b, c, d = table["A"], table["B"], table["C"], table["D"]
    assert (a["no_of_bids"], b["no_of_bids"], c["no_of_bids"], d["no_of_bids"]) == (4, 5, 1, 0)
    assert (a["merchandise_home_goods"], a["merchandise_jewelry"], a["merchandise_mobile"]) == (1, 0, 1)
    assert (b["no_of_country_visited"], b["no_of_device"], b["no_of_ip"], b["no_of_url"]) == (1, 1, 1, 2)
    assert (a["mean_bids_per_auction"], b["mean_bids_per_auction"]) == (2, 2.5)
    assert (a["no_of_auction_won"], b["no_of_auction_won"], c["no_of_auction_won"]) == (1, 1, 1)


def test_gap_summaries(table):
    a, b = table["A"], table["B"]
    assert [a[f"{s}_resp_time_diff"] for s in ("min", "max", "mean", "median")] == pytest.approx([2, 6, 13 / 3, 5])
    assert a["std_resp_time_diff"] == pytest.approx(2.081666, abs=1e-6)
    assert [a[f"{s}_time_diff_consecutive"] for s in ("min", "max", "median")] == [0, 10, 10]
    assert [b[f"{s}_resp_time_diff"] for s in ("min", "max", "mean", "median")] == [4, 5, 4.5, 4.5]
    assert b["min_time_diff_consecutive"] == 3


def test_entropy_and_swapped_names(table):
    a, b = table["A"], table["B"]
    assert (a["ip_entropy"], b["ip_entropy"]) == pytest.approx((1.0, 0.257542), abs=1e-6)
    assert (a["url_entropy"], b["url_entropy"]) == pytest.approx((0.811278, 0.970951), abs=1e-6)
    assert a["median_bids"] == pytest.approx(1.414214, abs=1e-6) and a["std_bids"] == 2
    assert [b[f"{s}_bids_price_by_time"] for s in ("min", "max", "mean", "median")] == [14, 30, 24, 25]


def test_class_mean_filling(table):
    assert table["C"]["mean_resp_time_diff"] == pytest.approx(4.5)
    assert table["E"]["mean_resp_time_diff"] == pytest.approx(13 / 3)
    assert table["B"]["std_time_diff_consecutive"] is None
    assert table["E"]["std_time_diff_consecutive"] == pytest.approx(5.773503, abs=1e-6)
    assert table["D"]["mean_bids"] == pytest.approx(1.75)
    assert table["D"]["min_bids_price_by_time"] == pytest.approx(27)


def _write_parts(spark, folder: str, parts: int, which) -> None:
    """Write some of ``parts`` slices of the odd log as separate files; later
    slices hold late bids and re-delivered copies of earlier ones."""
    raw = spark.read.parquet(os.path.join(data_root(), "odd", "bid_log.parquet"))
    sliced = raw.withColumn("_part", (F.abs(F.xxhash64("bid_id", "url", "time")) % parts).cast("int"))
    for i in which:
        sliced.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part_{i}"))


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def _odd_log(spark):
    return clean_bid_log(spark.read.parquet(os.path.join(data_root(), "odd", "bid_log.parquet")))


def _same(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for k, row in want.items():
        for c, v in row.items():
            if v is None:
                assert got[k][c] is None, (k, c)
            elif isinstance(v, str):
                assert got[k][c] == v, (k, c)
            else:
                assert got[k][c] == pytest.approx(v, rel=1e-9), (k, c)
