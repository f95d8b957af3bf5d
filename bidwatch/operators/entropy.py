"""Value shares and Shannon entropy per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, key: str, col: str) -> DataFrame:
    """(key, col, n): rows per key and value, the NULL value included."""
    return df.where(F.col(key).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("n"))


def value_shares(df: DataFrame, key: str, col: str) -> DataFrame:
    """(key, col, n, share) for non-NULL values; share divides by all the
    key's rows, NULL values included, so shares may sum to less than 1.

    The totals are joined, so a key with very many values can be split.
    """
    counts = value_counts(df, key, col)
    totals = counts.groupBy(key).agg(F.sum("n").alias("total"))
    return counts.where(F.col(col).isNotNull()).join(totals, key).select(
        key, col, F.col("n").cast("bigint").alias("n"), (F.col("n") / F.col("total")).alias("share")
    )


def entropy(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Shannon entropy in bits of each key's values; 0 when it has none.

    With ``t`` rows of a key, the sum of ``n / t * log2(n / t)`` needs only the
    sums of ``n`` and ``n * log2(n)``, which Spark combines before the shuffle.
    """
    present = F.col(col).isNotNull()
    sums = value_counts(df, key, col).groupBy(key).agg(
        F.sum("n").alias("total"),
        F.sum(F.when(present, F.col("n"))).alias("known"),
        F.sum(F.when(present, F.col("n") * F.log2("n"))).alias("weighted"),
    )
    bits = (F.col("known") * F.log2("total") - F.col("weighted")) / F.col("total")
    return sums.select(key, F.coalesce(bits, F.lit(0.0)).alias(out))
