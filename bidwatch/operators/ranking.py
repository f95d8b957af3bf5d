"""Running sums and ranks within groups, split over many tasks.

A running sum over ``Window.partitionBy(group).orderBy(...)`` puts a whole
group in one task. Here the caller supplies a coarse *bucket*, any monotone
function of the ordering (a prefix of a string key, a quantile index of a
number): the running sum is taken inside (group, bucket) partitions and
offset by the totals of earlier buckets, which form a small table of one
row per (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
    bucket: Column,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``prefix + m``: the inclusive running sum of each measure.

    Rows are ordered by ``order`` inside each group; ``bucket`` must not
    decrease along that order. Ties in ``order`` are summed in an arbitrary
    but fixed order, so aggregate ties away first when they matter.
    """
    group = list(group)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    b = df.withColumn("_rt_b", bucket)
    in_bucket = Window.partitionBy(*group, "_rt_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = b.withColumns({f"_rt_l{i}": F.sum(m).over(in_bucket) for i, m in enumerate(measures)})
    totals = b.groupBy(*group, "_rt_b").agg(*[F.sum(m).alias(f"_rt_t{i}") for i, m in enumerate(measures)])
    before = Window.partitionBy(*group).orderBy("_rt_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_rt_b", *[F.sum(f"_rt_t{i}").over(before).alias(f"_rt_o{i}") for i in range(len(measures))]
    )
    out = local.join(offsets, on=group + ["_rt_b"], how="left")
    out = out.withColumns(
        {
            prefix + m: F.coalesce(F.col(f"_rt_o{i}"), F.lit(0)) + F.col(f"_rt_l{i}")
            for i, m in enumerate(measures)
        }
    )
    return out.drop("_rt_b", *[f"_rt_{k}{i}" for k in "lo" for i in range(len(measures))])


def quantile_bucket(
    df: DataFrame, group: Sequence[str], value: str, buckets: int = 64, accuracy: int = 1000
) -> DataFrame:
    """Add ``_qbucket``: the index of ``value`` among per-group quantile
    boundaries (monotone in value; equal values share a bucket).

    The boundaries are one small array per group, broadcast to the rows;
    callers use it where the number of groups is bounded (features, folds).
    """
    group = list(group)
    probs = [i / buckets for i in range(1, buckets)]
    if group:
        bounds = df.groupBy(*group).agg(F.percentile_approx(value, probs, accuracy).alias("_qb"))
        joined = df.join(F.broadcast(bounds), on=group, how="left")
    else:
        joined = df.withColumn("_qb", df.select(F.percentile_approx(value, probs, accuracy)).scalar())
    idx = F.size(F.filter(F.col("_qb"), lambda b: b < F.col(value)))
    return joined.withColumn("_qbucket", F.coalesce(idx, F.lit(0))).drop("_qb")
