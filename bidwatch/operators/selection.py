"""Feature scoring and selection, and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted
from bidwatch.operators.ranking import running_totals
from bidwatch.session import keep


def _stack(columns: Sequence[str], value_of) -> str:
    parts = ", ".join(f"'{c}', {i + 1}, {value_of(i, c)}" for i, c in enumerate(columns))
    return f"stack({len(columns)}, {parts}) as (feature, position, value)"


def chi2_scores(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """(feature, position, score): chi-square of each feature's per-class sums.

    O(c) is the feature's sum over class c, E(c) its total times the share of
    rows in class c; score = sum of (O - E)^2 / E. An all-zero feature scores
    NULL. O - E is formed from sums shifted by the column minimum (the shift
    cancels exactly), so columns near 1e18 do not lose their differences.
    """
    features = list(features)
    mins = df.agg(*[F.min(F.col(quoted(c))).cast("double").alias(f"_s{i}") for i, c in enumerate(features)])
    shift = {i: mins.select(f"_s{i}").scalar() for i in range(len(features))}
    per_class = df.groupBy(label).agg(
        F.count(F.lit(1)).cast("double").alias("_rows"),
        *[F.sum(F.col(quoted(c)).cast("double")).alias(f"_o{i}") for i, c in enumerate(features)],
        *[
            F.sum(F.col(quoted(c)).cast("double") - shift[i]).alias(f"_d{i}")
            for i, c in enumerate(features)
        ],
    )
    stack = ", ".join(f"'{_esc(c)}', {i + 1}, _o{i}, _d{i}" for i, c in enumerate(features))
    long = per_class.selectExpr(
        quoted(label), "_rows", f"stack({len(features)}, {stack}) as (feature, position, o, d)"
    )
    by_feature = Window.partitionBy("feature")
    total = F.sum("o").over(by_feature)
    d_total = F.sum("d").over(by_feature)
    n_total = F.sum("_rows").over(by_feature)
    share = F.col("_rows") / n_total
    terms = long.select(
        "feature",
        "position",
        total.alias("total"),
        (F.col("d") - share * d_total).alias("o_minus_e"),
        (total * share).alias("e"),
    )
    return terms.groupBy("feature", "position").agg(
        F.when(F.first("total") != 0, F.sum(F.try_divide(F.col("o_minus_e") * F.col("o_minus_e"), F.col("e")))).alias("score")
    ).select("feature", F.col("position").cast("int"), "score")


def _esc(v: str) -> str:
    return v.replace("\\", "\\\\").replace("'", "\\'")


def rank_features(scores: DataFrame) -> DataFrame:
    """Add ``rank``: 1 for the best score, NULL scores last, ties by position.

    The window runs over one row per feature (a bounded table).
    """
    order = Window.orderBy(F.col("score").desc_nulls_last(), F.col("position"))
    return scores.withColumn("rank", F.row_number().over(order).cast("int"))


def top_k(scores: DataFrame, k: int) -> DataFrame:
    return rank_features(scores).where(F.col("rank") <= k)


def selected_features(scores: DataFrame, k: int) -> list[str]:
    """The names of the k best features, in their original column order."""
    rows = top_k(scores, k).select("feature", "position").collect()
    return [r.feature for r in sorted(rows, key=lambda r: r.position)]


def stratified_folds(
    df: DataFrame, key: str, label: str, k: int = 4, bucket: Column | None = None
) -> DataFrame:
    """Add ``fold``: unshuffled stratified folds in ``key`` order.

    Each class's rows, in key order, are cut into k contiguous blocks. Class
    c with n rows gives fold i ``n div k`` rows plus one when
    ``pmod(i - o, k) < n mod k``, where o counts the rows of the classes
    whose first row comes earlier. Row ranks within a class come from a
    bucketed running count; ``bucket`` must be monotone in the key. By default
    it is the row's partition after dealing the rows out by ranges of the key.
    """
    if bucket is None:
        df = keep(df.repartitionByRange(key).withColumn("_range", F.spark_partition_id()))
        bucket = F.col("_range")
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias("_first"))
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.withColumn("_o", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    sizes = [
        F.floor(F.col("_n") / k)
        + F.when(F.pmod(F.lit(i) - F.col("_o"), F.lit(k)) < F.pmod(F.col("_n"), F.lit(k)), 1).otherwise(0)
        for i in range(k)
    ]
    ends = []
    acc = None
    for s in sizes[:-1]:
        acc = s if acc is None else acc + s
        ends.append(acc)
    classes = classes.select(label, *[e.alias(f"_e{i}") for i, e in enumerate(ends)])
    ranked = running_totals(df.withColumn("_one", F.lit(1)), [label], [key], ["_one"], bucket)
    ranked = ranked.join(F.broadcast(classes), on=label)
    r = F.col("cum__one") - 1
    fold = sum((F.when(r >= F.col(f"_e{i}"), 1).otherwise(0) for i in range(k - 1)), F.lit(0))
    return ranked.withColumn("fold", fold.cast("int")).drop("_range", "_one", "cum__one", *[f"_e{i}" for i in range(k - 1)])
