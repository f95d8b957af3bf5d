"""Missing-value filling by class or table mean or median.

Class statistics form a table with one row per class (the label is binary),
which is broadcast to the rows. Table-wide statistics are scalar subqueries,
which Spark merges into one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted
from bidwatch.operators.summaries import DEFAULT_ACCURACY, grouped_median


def _fill_from(df: DataFrame, stats: DataFrame, columns: Sequence[str], on: list[str]) -> DataFrame:
    renamed = stats.select(*on, *[F.col(quoted(c)).alias(f"_fill{i}") for i, c in enumerate(columns)])
    joined = df.join(F.broadcast(renamed), on=on, how="left")
    filled = joined.withColumns(
        {c: F.coalesce(F.col(quoted(c)), F.col(f"_fill{i}")) for i, c in enumerate(columns)}
    )
    return filled.select(*[quoted(c) for c in df.columns])


def fill_group_mean(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """NULL -> mean of the column over rows of the same class that have a value."""
    stats = df.groupBy(label).agg(*[F.avg(F.col(quoted(c))).alias(c) for c in columns])
    return _fill_from(df, stats, columns, [label])


def fill_global_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL -> mean of the column over the whole table."""
    return df.withColumns(
        {c: F.coalesce(F.col(quoted(c)), df.select(F.avg(F.col(quoted(c)))).scalar()) for c in columns}
    )


def fill_mean_of(df: DataFrame, columns: Sequence[str], source: DataFrame) -> DataFrame:
    """NULL -> mean of the like-named column of another table."""
    means = source.agg(*[F.avg(F.col(quoted(c))) for c in columns]).first()
    return df.withColumns({c: F.coalesce(F.col(quoted(c)), F.lit(mean)) for c, mean in zip(columns, means, strict=True)})


def _long_medians(df: DataFrame, columns: Sequence[str], keys: list[str], accuracy: int) -> DataFrame:
    stack = ", ".join(f"'{i}', cast({quoted(c)} as double)" for i, c in enumerate(columns))
    long = df.selectExpr(*[quoted(k) for k in keys], f"stack({len(columns)}, {stack}) as (_col, _val)")
    return grouped_median(long, keys + ["_col"], "_val", "_med", accuracy=accuracy)


def fill_group_median(df: DataFrame, columns: Sequence[str], label: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """NULL -> exact median of the column over rows of the same class."""
    med = _long_medians(df, columns, [label], accuracy)
    wide = med.groupBy(label).pivot("_col", [str(i) for i in range(len(columns))]).agg(F.first("_med"))
    stats = wide.select(label, *[F.col(str(i)).alias(c) for i, c in enumerate(columns)])
    return _fill_from(df, stats, columns, [label])


def fill_global_median(df: DataFrame, columns: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """NULL -> exact median of the column over the whole table."""
    keyed = df.withColumn("_all", F.lit(0))
    med = _long_medians(keyed, columns, ["_all"], accuracy)
    wide = med.groupBy("_all").pivot("_col", [str(i) for i in range(len(columns))]).agg(F.first("_med"))
    stats = wide.select("_all", *[F.col(str(i)).alias(c) for i, c in enumerate(columns)])
    return _fill_from(keyed, stats, columns, ["_all"]).drop("_all")
