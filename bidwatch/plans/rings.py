"""Rings of bidders that share payment accounts or addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwatch.functions.columns import null_if_missing
from bidwatch.operators.components import components
from bidwatch.plans import tables
from bidwatch.session import Scratch

KEY = "bidder_id"
LINKS = ("payment_account", "address")


def account_rings(train: DataFrame, test: DataFrame, scratch: Scratch) -> DataFrame:
    """Group bidders that share a payment account or an address, directly or through others.

    ``train`` and ``test`` are rosters as delivered: repeated rows and unusable labels are fine. Returns a row per bidder
    that is linked to another: ``bidder_id``, ``ring`` (the ring's smallest
    bidder_id), ``ring_size``, and how many of the ring are ``labelled`` and known
    ``bots``. Missing values link nobody.

    Each value links its bidders to the smallest of them only, so a value that many
    share has as many links as bidders.
    """
    both = train.select(KEY, *LINKS, "outcome").unionByName(test.select(KEY, *LINKS), allowMissingColumns=True)
    both = both.where(F.col(KEY).isNotNull())
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), null_if_missing(c).alias("value")) for c in LINKS]))
    shared = both.select(KEY, values.alias("link")).where("link.value is not null").distinct()
    hubs = shared.groupBy("link").agg(F.min(KEY).alias("hub"))
    edges = shared.join(hubs, "link").select(F.col(KEY).alias("u"), F.col("hub").alias("v"))
    found = components(edges, scratch)
    # The smallest bidder of each ring isn't listed by the components.
    members = found.toDF(KEY, "ring").unionAll(found.select("component", "component").distinct())
    known = both.groupBy(KEY).agg(F.max(F.when(F.col("outcome").isin(0.0, 1.0), F.col("outcome"))).alias("outcome"))
    members = scratch.save(members.join(known, KEY), "ring-members")
    counts = members.groupBy("ring").agg(
        F.count("*").alias("ring_size"), F.count("outcome").alias("labelled"), F.count_if(F.col("outcome") == 1.0).alias("bots")
    )
    return members.join(counts, "ring").select(KEY, "ring", "ring_size", "labelled", "bots")


def account_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    with Scratch(spark) as scratch:
        found = account_rings(tables.raw_train_roster(spark, data_dir), tables.raw_test_roster(spark, data_dir), scratch)
        return scratch.save(found, "account-rings", last=True)
