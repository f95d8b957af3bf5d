"""Rules that must hold at any size: no cap on categories, folds of any key, exact ties."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from bidwatch.operators import summaries
from bidwatch.operators.activity import category_flags_long, flag_feature_names
from bidwatch.operators.selection import stratified_folds
from bidwatch.operators.sequence import gap_to_previous


def test_flags_for_many_categories(spark):
    log = spark.range(1001).selectExpr("id % 3 as bidder", "concat('c', id) as category")
    flags = category_flags_long(log, "bidder", "category")
    assert flags.count() == 3 * 1001 and flags.where("flag = 1").count() == 1001


def test_lower_case_category_keeps_its_name():
    names = flag_feature_names(["Jewelry", "home goods", "jewelry"], "merchandise_")
    assert names[1:] == ["merchandise_home_goods", "merchandise_jewelry"]
    assert names[0] == flag_feature_names(["Auto", "Jewelry", "jewelry"], "merchandise_")[1] != "merchandise_Jewelry"


def test_folds_of_numeric_keys(spark):
    rows = spark.range(1, 13).selectExpr("id as key", "1.0 as label")
    got = {r.key: r.fold for r in stratified_folds(rows, "key", "label").collect()}
    assert [got[k] for k in range(1, 13)] == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_bids_without_an_auction_are_spread_out(spark):
    log = spark.range(5000).selectExpr("id", "if(id % 2 = 0, null, id % 3) as auction", "id as time")
    gaps = gap_to_previous(log, ["auction"], "time", ["time", "id"], 10**6, "gap")
    tasks = gaps.where("auction is null").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 1500
    assert gaps.where("auction is null and gap is null").count() == 2500


def test_median_of_a_large_group_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(summaries, "PIECE_ROWS", 3)
    rng = random.Random(5)
    rows = [(k, rng.choice([7, rng.randrange(1000)])) for k in "aab" for _ in range(2000)] + [("c", 4)] * 99
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.median for r in summaries.grouped_median(df, ["k"], "v", accuracy=50).collect()}
    assert got == {k: statistics.median(v for key, v in rows if key == k) for k in "abc"}
