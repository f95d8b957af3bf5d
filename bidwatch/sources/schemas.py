"""Declared schemas and positional binding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidwatch.functions.columns import quoted
from bidwatch.sources.csv_io import csv_scan_named


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table and bind its columns to ``schema`` by position.

    Parquet files carry their own names; the declared names and types win,
    column by column, so a renamed or retyped upstream column cannot shift
    meaning silently. CSV files are read with the schema directly (the
    header line is skipped, not trusted).
    """
    if fmt == "csv":
        return csv_scan_named(spark, path, schema)
    raw = spark.read.format(fmt).load(path)
    if len(raw.columns) < len(schema.fields):
        raise ValueError(
            f"{path}: expected {len(schema.fields)} columns, found {len(raw.columns)}"
        )
    return raw.select(
        *[
            F.col(quoted(src)).cast(field.dataType).alias(field.name)
            for src, field in zip(raw.columns, schema.fields)
        ]
    )
