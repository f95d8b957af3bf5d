"""Feature profiling as tables: log-scale histograms and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted
from bidwatch.operators.moments import pair_sums


def log_histogram(
    df: DataFrame, value: str, group: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Histogram of ln(x) over [0, top] in ``bins`` equal bins, per group.

    Only x >= 1 counts (ln(x) >= 0). ``top`` is the group's greatest ln(x);
    bin b holds lo <= v < hi and the last bin also holds v = top. When top
    is 0 every row lands in bin 0 and all edges are 0. Every group with a
    kept row gets all ``bins`` rows; empty bins have n = 0.

    The per-group maxima form a table of one row per group, which is broadcast,
    so groups must be few (classes and features); the bin grid is generated per group with ``sequence``.
    """
    group = list(group)
    v = F.log(F.col(quoted(value)).cast("double"))
    kept = df.where(F.col(quoted(value)) >= 1).select(*[F.col(quoted(g)) for g in group], v.alias("_v"))
    if not group:
        kept = kept.withColumn("_g", F.lit(0))
        keys = ["_g"]
    else:
        keys = group
    tops = kept.groupBy(*keys).agg(F.max("_v").alias("_top"))
    bin_of = F.when(F.col("_top") == 0, F.lit(0)).otherwise(
        F.least(F.floor(F.col("_v") / F.col("_top") * bins), F.lit(bins - 1))
    ).cast("int")
    counts = (
        kept.join(F.broadcast(tops), on=keys)
        .select(*keys, bin_of.alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = tops.select(*keys, "_top", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, on=keys + ["bin"], how="left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("bin") * F.col("_top") / bins).alias("lo"),
        ((F.col("bin") + 1) * F.col("_top") / bins).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out.drop("_g") if not group else out


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature_a, feature_b, r) for every ordered pair, diagonal included.

    r is Pearson's correlation over the rows where both values are present,
    NULL when fewer than two such rows or either side is constant there.

    Each column is shifted by its mean (one aggregation, read as scalar
    subqueries) so values near 1e18 keep exact differences. Every task then
    reduces its rows to pairwise sums (counts, sums, squares and cross
    products over the rows where both values are present) with a few matrix
    products; Spark adds those partial sums per pair, so the work per task
    is bounded by its rows and the number of features squared.
    """
    columns = list(columns)
    f = len(columns)
    means = df.agg(*[F.avg(F.col(quoted(c)).cast("double")).alias(f"_m{i}") for i, c in enumerate(columns)])
    centred = df.select(
        *[
            (F.col(quoted(c)).cast("double") - means.select(f"_m{i}").scalar()).alias(f"_c{i}")
            for i, c in enumerate(columns)
        ]
    )
    sums = pair_sums(centred, [f"_c{i}" for i in range(f)])
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    # A column constant on the shared rows has zero spread up to rounding.
    tiny = 1e-12
    ok = (n >= 2) & (sxx > tiny * F.greatest(F.col("saa"), F.lit(1e-300))) & (
        syy > tiny * F.greatest(F.col("sbb"), F.lit(1e-300))
    )
    r = F.when(ok, F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)))
    names_arr = F.array(*[F.lit(c) for c in columns])
    return sums.select(
        F.element_at(names_arr, F.col("i") + 1).alias("feature_a"),
        F.element_at(names_arr, F.col("j") + 1).alias("feature_b"),
        r.alias("r"),
    )
