"""CSV scans and sinks that keep every character of a text.

Fields are quoted and quotes within them doubled, so commas, backslashes and
line breaks need no escapes. A text may hold line breaks, so one task reads a
whole file; so tables are written as many files of a moderate size.
NULL and the empty text both load as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidwatch.session import Scratch

FILE_ROWS = 500_000
DIALECT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_scan_named(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV, skip the header and bind the columns to ``schema`` by position."""
    return spark.read.csv(path, schema=schema, enforceSchema=True, multiLine=True, **DIALECT)


def csv_scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV taking names from the header; every column is text."""
    return spark.read.csv(path, multiLine=True, **DIALECT)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV parts with a header, replacing earlier output."""
    df.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).csv(path, quoteAll=True, emptyValue="", **DIALECT)


def replace_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV once it is complete: a job that fails leaves the earlier output as it was."""
    with Scratch(df.sparkSession) as scratch:
        write_csv(scratch.save(df, "complete"), path)
