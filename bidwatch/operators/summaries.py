"""Grouped summaries: min, max, mean, sample standard deviation and median.

Means and deviations are algebraic and combine map-side. The exact median is
the hard part: Spark's ``median`` keeps a group's distinct values in one
buffer, which breaks on a group holding a large share of the data. So it serves
the groups of ordinary size only. For the others a
mergeable quantile sketch brackets the middle ranks, equal values become one row
with their count, only those inside the bracket (plus a count of those below it) are
kept, and their ranks are resolved exactly. The bracket of a large group is cut
into pieces of a fixed expected size, so no task holds a growing part of it. Large values (nanosecond times) are
shifted by a global constant before the double arithmetic so that the
deviations are computed from exact differences.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.operators.ranking import running_totals

# Relative rank error of the bracketing sketch; the bracket spans +-10x it.
DEFAULT_ACCURACY = 10000
# Join partitions each group's rows are spread over when meeting its bracket.
DEFAULT_SALT = 16
# Rows that a piece of a bracket is expected to have.
PIECE_ROWS = 100_000
# A group with more values than this is too large for one buffer.
BUSY_ROWS = 500_000


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str = "median",
    accuracy: int = DEFAULT_ACCURACY,
    salt: int = DEFAULT_SALT,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values).

    Groups with a NULL key and NULL values are ignored. Returns one row per
    group with at least one value: ``keys`` and ``out`` (double).
    """
    keys = list(keys)
    v = "_med_v"
    base = df.select(*[F.col(k) for k in keys], F.col(value).alias(v)).where(F.col(v).isNotNull())
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    # At most one row per ``busy_rows`` rows of the table.
    busy = F.broadcast(base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_med_n")).where(F.col("_med_n") > busy_rows))
    ordinary = base.join(busy, on=keys, how="left_anti").groupBy(*keys).agg(F.median(v).alias(out))
    large = _bracketed_median(base.join(busy, on=keys, how="left_semi"), keys, v, out, accuracy, salt)
    return ordinary.unionByName(large)


def _bracketed_median(base: DataFrame, keys: list[str], v: str, out: str, accuracy: int, salt: int) -> DataFrame:
    """The exact median of groups of any size, whose rows stay spread over tasks."""
    delta = 10.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)
    bracket = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_med_n"),
        F.percentile_approx(v, [lo_p, hi_p], accuracy).alias("_med_b"),
    )
    # The sketch works in doubles; widen its edges by a relative margin well
    # above double rounding so integer values near 1e18 stay inside.
    lo, hi = F.col("_med_b")[0], F.col("_med_b")[1]
    bracket = bracket.select(
        *keys,
        "_med_n",
        (lo.cast("double") - F.abs(lo.cast("double")) * 1e-14).alias("_med_lo"),
        (hi.cast("double") + F.abs(hi.cast("double")) * 1e-14).alias("_med_hi"),
        F.explode(F.sequence(F.lit(0), F.lit(salt - 1))).alias("_med_s"),
    )
    counted = base.groupBy(*keys, v).agg(F.count(F.lit(1)).alias("_med_one"))
    salted = counted.withColumn("_med_s", F.pmod(F.xxhash64(F.col(v)), F.lit(salt)).cast("int"))
    pieces = F.ceil(F.col("_med_n") * (2 * delta / PIECE_ROWS))
    share = F.try_divide(F.col(v) - F.col("_med_lo"), F.col("_med_hi") - F.col("_med_lo"))
    piece = F.when(F.col(v) < F.col("_med_lo"), 0).otherwise(F.coalesce(F.floor(share * pieces), F.lit(0)))
    inside = (
        salted.join(bracket, on=keys + ["_med_s"], how="inner")
        .where(F.col(v) <= F.col("_med_hi"))
        .select(*keys, "_med_n", F.when(F.col(v) >= F.col("_med_lo"), F.col(v)).alias("_med_in"), piece.alias("_med_p"), "_med_one")
        .groupBy(*keys, "_med_n", "_med_p", "_med_in")
        .agg(F.sum("_med_one").alias("_med_c"))
    )
    ranked = running_totals(inside, keys, [F.col("_med_in").asc_nulls_first()], ["_med_c"], F.col("_med_p"), "_cum")
    ranked = ranked.withColumnRenamed("_cum_med_c", "_med_cum")
    k1 = F.floor((F.col("_med_n") + 1) / 2)
    k2 = F.floor(F.col("_med_n") / 2) + 1
    start = F.col("_med_cum") - F.col("_med_c")

    def holds(k):
        return F.col("_med_in").isNotNull() & (start < k) & (k <= F.col("_med_cum"))

    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(holds(k1), F.col("_med_in"))).alias("_med_v1"),
        F.max(F.when(holds(k2), F.col("_med_in"))).alias("_med_v2"),
    )
    v1 = F.col("_med_v1").cast("double")
    v2 = F.col("_med_v2").cast("double")
    mid = F.when(
        F.col("_med_v1") == F.col("_med_v2"), v1
    ).otherwise(v1 + (F.col("_med_v2") - F.col("_med_v1")).cast("double") / 2.0)
    return picked.select(*keys, mid.alias(out))


def summary_stats(
    df: DataFrame,
    key: str,
    value: str,
    names: Mapping[str, str],
    shift: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per-key statistics of ``value``; ``names`` maps stat -> output column.

    Stats are ``min``, ``max``, ``mean``, ``std`` (sample, NULL for one
    value) and ``median`` (exact). With ``shift`` the values are offset by
    their global minimum (a scalar subquery, not a driver round trip) before
    conversion to double, so large integer values keep exact differences.
    """
    base = df.select(key, value).where(F.col(key).isNotNull() & F.col(value).isNotNull())
    if shift:
        origin = base.select(F.min(value)).scalar()
        centred = (F.col(value) - origin).cast("double")
    else:
        origin = None
        centred = F.col(value).cast("double")
    aggs = []
    if "min" in names:
        aggs.append(F.min(value).cast("double").alias(names["min"]))
    if "max" in names:
        aggs.append(F.max(value).cast("double").alias(names["max"]))
    if "mean" in names:
        mean = F.avg(centred)
        if origin is not None:
            mean = mean + origin.cast("double")
        aggs.append(mean.alias(names["mean"]))
    if "std" in names:
        aggs.append(F.stddev_samp(centred).alias(names["std"]))
    stats = base.groupBy(key).agg(*aggs)
    if "median" not in names:
        return stats
    med = grouped_median(base, [key], value, names["median"], accuracy=accuracy)
    ordered = [names[s] for s in ("min", "max", "mean", "std", "median") if s in names]
    return stats.join(med, on=key, how="left").select(key, *ordered)


STATS5 = ("min", "max", "mean", "std", "median")


def stats5_names(suffix: str) -> dict[str, str]:
    """``{min: min_<suffix>, max: max_<suffix>, ...}``."""
    return {s: f"{s}_{suffix}" for s in STATS5}
