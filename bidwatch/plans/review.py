"""Reports for reviewers: auctions to correct, and where a bidder stands among known people and bots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted
from bidwatch.operators.ranking import quantile_bucket, running_totals
from bidwatch.plans import bids, tables
from bidwatch.session import keep
from bidwatch.sources.feature_tables import feature_columns

KEY = bids.KEY
LABEL = "outcome"


def auctions_won_by_bots(log: DataFrame, roster: DataFrame) -> DataFrame:
    """The auctions whose closing bid is a known bot's, with the closing bid of everyone else.

    ``winner`` is the bot; ``next_winner``, ``next_bid_id`` and ``next_time`` are NULL
    where only known bots bid. The log is reduced to one row per auction and bidder
    before it meets the roster.
    """
    last = F.max(F.struct(bids.TIME, bids.BID, KEY)).alias("last")
    per_bidder = log.where(F.col(bids.AUCTION).isNotNull()).groupBy(bids.AUCTION, KEY).agg(F.count("*").alias("n"), last)
    bots = roster.where(F.col(LABEL) == 1).select(KEY, F.lit(True).alias("bot")).distinct()
    marked = per_bidder.join(bots, KEY, "left").withColumn("bot", F.col("bot").isNotNull())
    auctions = marked.groupBy(bids.AUCTION).agg(
        F.sum("n").alias("bids"),
        F.sum(F.when(F.col("bot"), F.col("n")).otherwise(0)).alias("bot_bids"),
        F.max(F.when(F.col("bot"), F.col("last"))).alias("bots_last"),
        F.max(F.when(~F.col("bot"), F.col("last"))).alias("next"),
    )
    won = auctions.where(F.col("next").isNull() | (F.col("bots_last") > F.col("next"))).where("bots_last is not null")
    return won.select(
        bids.AUCTION, F.col("bots_last")[KEY].alias("winner"), "bids", "bot_bids",
        F.col("next")[KEY].alias("next_winner"), F.col("next")[bids.BID].alias("next_bid_id"), F.col("next")[bids.TIME].alias("next_time"),
    )


def _values(df: DataFrame, names: list[str], *others: str) -> DataFrame:
    """A row per bidder and feature; NaN is no value."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(quoted(c)).cast("double"), F.lit(None)).alias("value")) for c in names]
    return df.select(*others, F.inline(F.array(*pairs)))


def feature_standing(labelled: DataFrame, asked: DataFrame) -> DataFrame:
    """For each asked bidder and feature, the share of known people and of known bots with a lower value.

    Equal values count half. A share is NULL if the bidder has no value or no labelled
    row can be compared. Shares are found once per distinct value, with running
    counts split over quantile buckets, and joined to the bidders by value.
    """
    names = [c for c in feature_columns(labelled) if c in asked.columns]
    known = _values(labelled, names, LABEL).select(
        "feature", "value", (F.col(LABEL) == 0).cast("long").alias("people"), (F.col(LABEL) == 1).cast("long").alias("bots")
    )
    rows = _values(asked, names, KEY)
    every = known.unionByName(rows.select("feature", "value", F.lit(0).alias("people"), F.lit(0).alias("bots")))
    kinds = ["people", "bots"]
    counts = keep(every.where("value is not null").groupBy("feature", "value").agg(*[F.sum(k).alias(k) for k in kinds]))
    totals = counts.groupBy("feature").agg(*[F.sum(k).alias(f"all_{k}") for k in kinds])
    ranked = running_totals(quantile_bucket(counts, ["feature"], "value"), ["feature"], ["value"], kinds, F.col("_qbucket"))
    shares = [F.try_divide(F.col(f"cum_{k}") - F.col(k) / 2, F.col(f"all_{k}")).alias(f"{k.removesuffix('s')}_share") for k in kinds]
    standing = ranked.join(F.broadcast(totals), "feature").select("feature", "value", *shares)
    return rows.join(standing, ["feature", "value"], "left").select(KEY, "feature", "value", "people_share", "bot_share")


def auctions_won_by_bots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return auctions_won_by_bots(tables.bid_log(spark, data_dir), tables.train_roster(spark, data_dir))


def feature_standing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_standing(tables.features_train(spark, data_dir), tables.features_test(spark, data_dir))
