"""Time gaps between consecutive events of a group, without hot partitions.

A plain ``lag`` over ``Window.partitionBy(group)`` sends every event of a
group to one task; one bidder or auction holding a large share of the log
would then serialise the job. Here the groups with very many rows are cut into
time buckets, and the last time of the previous non-empty bucket joins each
bucket as a row of its own. The bucket is a monotone function of time, so
ordering by (bucket, time, ...) equals ordering by (time, ...), and the result
is exactly that of the unpartitioned window. All other groups stay whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted

SPREAD = 4096
# A group with more rows than this is cut into time buckets.
BUSY_ROWS = 500_000


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def gap_to_previous(
    df: DataFrame,
    group: Sequence[str],
    time: str,
    order: Sequence[str | Column],
    bucket_width: int,
    out: str,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Add ``out`` = ``time`` minus the time of the previous row of the group.

    ``order`` is the full ordering inside the group and must start with
    ``time`` (ties are then broken by the later columns). Rows with a NULL
    group key or time get NULL. ``bucket_width`` is in units of ``time``;
    it bounds how many rows one window partition holds for a group of more than
    ``busy_rows`` rows.
    """
    group = list(group)
    if bucket_width <= 0:
        raise ValueError("bucket_width must be positive")
    valid = F.col(time).isNotNull()
    for g in group:
        valid = valid & F.col(g).isNotNull()
    # At most one row per ``busy_rows`` rows of the table.
    busy = df.where(valid).groupBy(*group).agg(F.count(F.lit(1)).alias("_gap_n")).where(F.col("_gap_n") > busy_rows)
    bucket = F.expr(f"`{time}` div {int(bucket_width)}")
    across = Window.partitionBy(*group).orderBy("_gap_bucket")
    carried = (
        df.where(valid)
        .join(F.broadcast(busy), on=group, how="left_semi")
        .groupBy(*group, bucket.alias("_gap_bucket"))
        .agg(F.max(time).alias("_gap_last"))
        .select(*group, "_gap_bucket", F.lag("_gap_last").over(across).alias(time), F.lit(0).alias("_gap_spread"))
        .where(F.col(time).isNotNull())
    )
    # Rows without a gap are spread out, or all of them would meet in one task.
    spread = F.when(valid, 0).otherwise(F.pmod(F.xxhash64(*[quoted(c) for c in df.columns]), F.lit(SPREAD)).cast("int"))
    rows = df.join(F.broadcast(busy), on=group, how="left").select(
        *[F.col(quoted(c)) for c in df.columns],
        F.when(valid & F.col("_gap_n").isNotNull(), bucket).alias("_gap_bucket"),
        spread.alias("_gap_spread"),
        F.lit(True).alias("_gap_own"),
    )
    every = rows.unionByName(carried.withColumn("_gap_own", F.lit(False)), allowMissingColumns=True)
    in_bucket = Window.partitionBy(*group, "_gap_bucket", "_gap_spread").orderBy(*_order_cols(order))
    gap = F.when(valid, F.col(time) - F.lag(time).over(in_bucket))
    return every.withColumn(out, gap).where("_gap_own").drop("_gap_bucket", "_gap_spread", "_gap_own")
