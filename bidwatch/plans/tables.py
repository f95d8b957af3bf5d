"""Loading the auction tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidwatch.sources.bid_log import clean_bid_log, read_bid_log
from bidwatch.sources.feature_tables import read_feature_table
from bidwatch.sources.rosters import (
    clean_test_roster,
    clean_train_roster,
    read_test_roster,
    read_train_roster,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_bid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bid_log(spark, table_path(data_dir, "bid_log"))


def bid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned bid log of the folder."""
    return clean_bid_log(raw_bid_log(spark, data_dir))


def raw_train_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_train_roster(spark, table_path(data_dir, "bidder_train"))


def raw_test_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_test_roster(spark, table_path(data_dir, "bidder_test"))


def train_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_train_roster(raw_train_roster(spark, data_dir))


def test_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_test_roster(raw_test_roster(spark, data_dir))


def features_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_table(spark, table_path(data_dir, "features_train"))


def features_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_table(spark, table_path(data_dir, "features_test"))
