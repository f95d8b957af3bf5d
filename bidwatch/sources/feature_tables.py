"""Bidder feature tables (one wide row per bidder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted
from bidwatch.sources.csv_io import csv_scan_text

KEY = "bidder_id"
LABEL = "outcome"


def read_feature_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A feature table, its columns found by name.

    From CSV the bidder stays text, even where it looks like a number; all
    other columns are doubles, and an absent value stays NULL.
    """
    if fmt == "csv":
        raw = csv_scan_text(spark, path)
        numbers = [F.col(quoted(c)).cast("double").alias(c) for c in raw.columns if c != KEY]
        return raw.select(F.coalesce(KEY, F.lit("")).alias(KEY), *numbers)
    return spark.read.format(fmt).load(path)


def feature_columns(df: DataFrame, key: str = KEY, label: str = LABEL) -> list[str]:
    """Every column but the key and the label, in table order."""
    return [c for c in df.columns if c not in (key, label)]
