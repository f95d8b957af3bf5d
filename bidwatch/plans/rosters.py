"""Cleaning jobs and roster-level queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwatch.operators import activity
from bidwatch.plans import bids, tables
from bidwatch.sources.bid_log import clean_bid_log, quarantined_bids, write_clean_log
from bidwatch.sources.rosters import clean_train_roster, rejected_labels, require_both_classes

KEY = "bidder_id"


# ------------------------------------------------------------- cleaning


def bid_log_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned bid log every other job reads."""
    return clean_bid_log(tables.raw_bid_log(spark, data_dir))


def bid_log_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids left out of the cleaned log, with the reason and copy count."""
    return quarantined_bids(tables.raw_bid_log(spark, data_dir))


def write_clean_log_job(spark: SparkSession, data_dir: str, clean_path: str, rejects_path: str) -> None:
    """Write the cleaned log and its rejects, replacing earlier output."""
    write_clean_log(tables.raw_bid_log(spark, data_dir), clean_path, rejects_path)


def train_roster_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled roster, one row per bidder, usable labels only; fails
    when either class is absent."""
    return require_both_classes(clean_train_roster(tables.raw_train_roster(spark, data_dir)))


def train_roster_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the labelled roster: bidders with an unusable label."""
    return rejected_labels(tables.raw_train_roster(spark, data_dir))


def test_roster_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.test_roster(spark, data_dir)


# -------------------------------------------------------------- coverage


def roster_coverage(log: DataFrame, train: DataFrame, test: DataFrame, raw_members: DataFrame) -> DataFrame:
    """How the rosters and the log cover each other: one row per cohort."""
    counts = bids.bid_counts(log)

    def cohort(name: str, ids: DataFrame) -> DataFrame:
        joined = ids.select(KEY).distinct().join(counts, on=KEY, how="left")
        return joined.agg(
            F.lit(name).alias("cohort"),
            F.count(F.lit(1)).cast("bigint").alias("bidders"),
            F.count("no_of_bids").cast("bigint").alias("with_bids"),
            F.coalesce(F.sum("no_of_bids"), F.lit(0)).cast("bigint").alias("bids"),
        )

    log_only = counts.join(raw_members.select(KEY).distinct(), on=KEY, how="left_anti").agg(
        F.lit("log_only").alias("cohort"),
        F.count(F.lit(1)).cast("bigint").alias("bidders"),
        F.count(F.lit(1)).cast("bigint").alias("with_bids"),
        F.coalesce(F.sum("no_of_bids"), F.lit(0)).cast("bigint").alias("bids"),
    )
    return cohort("train", train).unionByName(cohort("test", test)).unionByName(log_only)


def roster_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_train = tables.raw_train_roster(spark, data_dir)
    raw_test = tables.raw_test_roster(spark, data_dir)
    members = raw_train.select(KEY).unionByName(raw_test.select(KEY))
    return roster_coverage(
        bids._log(spark, data_dir),
        tables.train_roster(spark, data_dir),
        tables.test_roster(spark, data_dir),
        members,
    )


# -------------------------------------------------------------- activity


def bidder_activity(log: DataFrame, rosters: dict[str, DataFrame], order=(bids.TIME, bids.BID)) -> DataFrame:
    """Bids placed and auctions won per roster bidder, 0 when none.

    ``rosters`` maps a roster name to its bidders; a bidder gets one row per
    roster it is in. Winners are taken over the whole log.
    """
    members = reduce(
        DataFrame.unionByName,
        [r.select(KEY).distinct().withColumn("roster", F.lit(name)) for name, r in rosters.items()],
    )
    counts = activity.count_per_key(log, KEY, "no_of_bids")
    won = activity.wins_per_key(
        activity.last_per_group(log, bids.AUCTION, list(order), [KEY]), KEY, "no_of_auction_won"
    )
    out = activity.attach(members, [counts, won], KEY)
    return activity.zero_fill(out, ["no_of_bids", "no_of_auction_won"]).select(
        KEY, "roster", F.col("no_of_bids").cast("bigint"), F.col("no_of_auction_won").cast("bigint")
    )


def bidder_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bidder_activity(
        bids._log(spark, data_dir),
        {"train": tables.train_roster(spark, data_dir), "test": tables.test_roster(spark, data_dir)},
    )


def merchandise_bot_share(log: DataFrame, train: DataFrame) -> DataFrame:
    """Per merchandise value: labelled bidders flagged for it and the bot share."""
    values = activity.category_table(log, "merchandise", bids.MERCHANDISE_PREFIX).select("merchandise")
    pairs = log.where(F.col("merchandise").isNotNull()).select(KEY, "merchandise").distinct()
    labelled = pairs.join(train.select(KEY, "outcome"), on=KEY, how="inner")
    per_value = labelled.groupBy("merchandise").agg(
        F.count(F.lit(1)).alias("bidders"), F.sum(F.when(F.col("outcome") == 1.0, 1).otherwise(0)).alias("bots")
    )
    out = values.join(per_value, on="merchandise", how="left")
    bidders = F.coalesce(F.col("bidders"), F.lit(0)).cast("bigint")
    bots = F.coalesce(F.col("bots"), F.lit(0)).cast("bigint")
    return out.select(
        "merchandise",
        bidders.alias("bidders"),
        bots.alias("bots"),
        F.when(bidders > 0, bots / bidders).alias("bot_share"),
    )


def merchandise_bot_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchandise_bot_share(bids._log(spark, data_dir), tables.train_roster(spark, data_dir))
