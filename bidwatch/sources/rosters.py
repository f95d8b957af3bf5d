"""Bidder rosters: the labelled training roster and the unlabelled test roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bidwatch.sources.schemas import read_declared

TEST_ROSTER_SCHEMA = StructType(
    [
        StructField("bidder_id", StringType()),
        StructField("payment_account", StringType()),
        StructField("address", StringType()),
    ]
)
TRAIN_ROSTER_SCHEMA = StructType(TEST_ROSTER_SCHEMA.fields + [StructField("outcome", DoubleType())])

LABELS = (0.0, 1.0)


def read_train_roster(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, TRAIN_ROSTER_SCHEMA, fmt)


def read_test_roster(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, TEST_ROSTER_SCHEMA, fmt)


def clean_test_roster(roster: DataFrame) -> DataFrame:
    """One row per bidder; repeated rows are identical, so any serves."""
    return roster.where(F.col("bidder_id").isNotNull()).dropDuplicates(["bidder_id"])


def clean_train_roster(roster: DataFrame, label: str = "outcome") -> DataFrame:
    """One row per bidder whose label is 0.0 or 1.0."""
    return clean_test_roster(roster).where(F.col(label).isin(list(LABELS)))


def rejected_labels(roster: DataFrame, label: str = "outcome") -> DataFrame:
    """The side output of :func:`clean_train_roster`: bidders with an unusable
    label, as written, and how many rows (``copies``) each has."""
    unusable = roster.where(F.col("bidder_id").isNotNull() & ~F.coalesce(F.col(label).isin(list(LABELS)), F.lit(False)))
    others = [c for c in roster.columns if c != "bidder_id"]
    return unusable.groupBy("bidder_id").agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))


def require_both_classes(roster: DataFrame, label: str = "outcome") -> DataFrame:
    """Fail unless both classes have at least one row; returns the roster."""
    present = {
        r[0] for r in roster.groupBy(label).agg(F.count(F.lit(1))).select(label).collect()
    }
    missing = [c for c in LABELS if c not in present]
    if missing:
        raise ValueError(f"labelled roster has no rows of class {missing}")
    return roster
