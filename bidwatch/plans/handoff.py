"""Tables handed from one job to the next as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted
from bidwatch.plans import tables
from bidwatch.session import lasting_path
from bidwatch.sources.bid_log import BID_LOG_SCHEMA, clean_bid_log
from bidwatch.sources.csv_io import csv_scan_named, write_csv
from bidwatch.sources.feature_tables import KEY, LABEL, read_feature_table


def csv_bid_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned bid log, loaded from a CSV copy of the delivered one."""
    path = lasting_path(spark, "bid-log-csv")
    write_csv(tables.raw_bid_log(spark, data_dir), path)
    return clean_bid_log(csv_scan_named(spark, path, BID_LOG_SCHEMA))


def csv_feature_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feature tables after their way through CSV files, told apart by ``split``."""
    loaded = {}
    for split, table in (("train", tables.features_train(spark, data_dir)), ("test", tables.features_test(spark, data_dir))):
        path = lasting_path(spark, f"features-{split}-csv")
        write_csv(table, path)
        loaded[split] = read_feature_table(spark, path, "csv").withColumn("split", F.lit(split))
    both = loaded["train"].unionByName(loaded["test"], allowMissingColumns=True)
    return both.select("split", KEY, LABEL, *[quoted(c) for c in both.columns if c not in ("split", KEY, LABEL)])
