"""Per-entity activity: counts, categories, distinct values, winners.

Each operator is a plain aggregation keyed by the entity (and sometimes a
group), so Spark combines partial results on the map side: a bidder holding a
tenth of all bids contributes one partial row per input partition, not all of
its bids, to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted
from bidwatch.operators.entropy import value_counts

def count_per_key(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Rows per non-NULL key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def category_values(df: DataFrame, col: str) -> list[str]:
    """Distinct non-NULL values of ``col`` in code-point order.

    Each value names a column of the feature table, so they are fetched; the
    rows they come from are not.
    """
    return sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())


def category_table(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """(value, position, feature): distinct values, 1-based rank, feature name."""
    values = (
        df.where(F.col(col).isNotNull())
        .groupBy()
        .agg(F.sort_array(F.collect_set(col)).alias("_values"))
    )
    return values.select(F.posexplode("_values").alias("_pos", col)).select(
        col,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.concat(F.lit(prefix), F.col(col)).alias("feature"),
    )


def category_flags_wide(
    df: DataFrame, key: str, col: str, values: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """One 0/1 column per value (named by ``names``): did the key ever have it."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[
            F.max(F.when(F.col(col) == F.lit(v), F.lit(1)).otherwise(F.lit(0))).alias(n)
            for v, n in zip(values, names)
        ]
    )


def category_flags_long(df: DataFrame, key: str, col: str) -> DataFrame:
    """(key, value, flag) for every key and every value of ``col``.

    The result has a row per pair, so the distinct keys are paired with the
    distinct values; the pairs that occur are then joined to them.
    """
    seen = df.where(F.col(key).isNotNull() & F.col(col).isNotNull()).select(key, col).distinct()
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    every = keys.crossJoin(df.where(F.col(col).isNotNull()).select(col).distinct())
    flagged = every.join(seen.withColumn("_seen", F.lit(1)), [key, col], "left")
    return flagged.select(key, col, F.coalesce("_seen", F.lit(0)).cast("int").alias("flag"))


def flag_feature_names(values: Sequence[str], prefix: str) -> list[str]:
    """Feature column names ``prefix + value`` with spaces as underscores.

    Of values that would give the same name (Spark column names ignore case)
    the one in lower case keeps it; the others get a checksum of the value
    appended, so a name doesn't change when other values appear.
    """
    plain = {}
    for v in sorted(values, key=lambda v: (v != v.lower(), v)):
        plain.setdefault(v.replace(" ", "_").lower(), v)
    return [
        prefix + v.replace(" ", "_") + ("" if plain[v.replace(" ", "_").lower()] == v else f"_{crc32(v.encode()):08x}")
        for v in values
    ]


def distinct_counts(df: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Distinct non-NULL values per key; ``columns`` maps output name to column.

    Each column is first counted by (key, value), which spreads a heavy key's
    values over many tasks. A job that also needs those counts for the entropy
    of a column shuffles them once.
    """
    known = {src: F.col(src).isNotNull() & (F.col("n") > 0) for src in columns.values()}  # without n, Spark would count anew
    found = [
        value_counts(df, key, src).select(key, F.lit(out).alias("_column"), known[src].cast("bigint").alias("_known"))
        for out, src in columns.items()
    ]
    return reduce(DataFrame.unionAll, found).groupBy(key).agg(
        *[F.sum(F.when(F.col("_column") == out, F.col("_known")).otherwise(0)).alias(out) for out in columns]
    )


def pair_counts(df: DataFrame, key: str, group: str, out: str = "n") -> DataFrame:
    """Rows per (key, group) with both present."""
    return (
        df.where(F.col(key).isNotNull() & F.col(group).isNotNull())
        .groupBy(key, group)
        .agg(F.count(F.lit(1)).alias(out))
    )


def mean_per_key(pairs: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of ``value`` per key."""
    return pairs.groupBy(key).agg(F.avg(value).alias(out))


def last_per_group(df: DataFrame, group: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple in each non-NULL group.

    Implemented as ``max(struct(order..., payload...))``: an ordinary
    aggregate that is combined map-side, so a very large group (a busy
    auction) is reduced to one candidate per partition before any shuffle.
    Rows with a NULL in the first order column never win.
    """
    fields = list(order) + [c for c in payload if c not in order]
    best = (
        df.where(F.col(group).isNotNull() & F.col(order[0]).isNotNull())
        .groupBy(group)
        .agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    )
    return best.select(group, *[F.col("_best")[c].alias(c) for c in fields])


def wins_per_key(last_rows: DataFrame, key: str, out: str) -> DataFrame:
    """Groups each key closed (one row per key with at least one)."""
    return count_per_key(last_rows, key, out)


def zero_fill(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Replace NULL with ``value`` in the given columns only."""
    return df.withColumns({c: F.coalesce(F.col(quoted(c)), F.lit(value)) for c in columns})


def attach(roster: DataFrame, parts: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join per-key aggregates onto the roster, keeping every roster row."""
    out = roster
    for part in parts:
        out = out.join(part, on=key, how="left")
    return out


def col_or(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name
