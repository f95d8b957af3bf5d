"""The bidder feature table: one wide row per roster bidder.

Columns, in order: ``outcome`` (labelled rosters only), ``no_of_bids``, one
0/1 flag per merchandise value, five distinct counts,
``mean_bids_per_auction``, ``no_of_auction_won``, five response-time
statistics, five own-gap statistics, the IP and URL entropies, five
bids-per-auction statistics, five bid-time statistics and ``bidder_id``.

Counts, flags and entropies of bidders without bids are 0; the statistics
are filled by imputation: with ``compat`` (the default) a labelled roster
takes the mean of the bidder's own class and an unlabelled roster the mean
of its own rows, as the original feature files were made.

Every per-bidder aggregate is keyed by ``bidder_id`` and computed once from
the log; the roster is joined to them with left joins, so bidders without
bids stay and log-only bidders drop out, while winners and response times
still see every bidder of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted
from bidwatch.operators import activity, imputation, summaries
from bidwatch.plans import bids, tables
from bidwatch.session import keep, stored

KEY = bids.KEY
LABEL = "outcome"

RESP = [f"{s}_resp_time_diff" for s in summaries.STATS5]
OWN = [f"{s}_time_diff_consecutive" for s in summaries.STATS5]
BIDS = ["min_bids", "max_bids", "mean_bids", "median_bids", "std_bids"]
TIMES = [f"{s}_bids_price_by_time" for s in summaries.STATS5]
IMPUTED = RESP + OWN + BIDS + TIMES


def bidder_aggregates(
    log: DataFrame,
    merchandise: Sequence[str],
    compat: bool = True,
    bucket_width: int = bids.TIME_BUCKET,
    order=(bids.TIME, bids.BID),
) -> tuple[DataFrame, list[str]]:
    """All per-bidder aggregates of the log, joined on ``bidder_id``."""
    names = activity.flag_feature_names(merchandise, bids.MERCHANDISE_PREFIX)
    kept = stored(bids.kept_gaps(log, compat, bucket_width), "gaps")
    resp = summaries.summary_stats(kept, KEY, "resp_time_diff", summaries.stats5_names("resp_time_diff"), shift=False)
    own = summaries.summary_stats(
        kept, KEY, "time_diff_consecutive", summaries.stats5_names("time_diff_consecutive"), shift=False
    )
    won = activity.wins_per_key(
        activity.last_per_group(log, bids.AUCTION, list(order), [KEY]), KEY, "no_of_auction_won"
    )
    parts = [
        activity.count_per_key(log, KEY, "no_of_bids"),
        activity.category_flags_wide(log, KEY, "merchandise", merchandise, names),
        bids.distinct_counts(log),
        bids.mean_bids_per_auction(log),
        won,
        resp,
        own,
        bids.ip_entropy(log),
        bids.url_entropy(log),
        bids.bids_per_auction_stats(log, compat),
        bids.bid_time_stats(log),
    ]
    return parts, names


def bidder_features(
    log: DataFrame,
    roster: DataFrame,
    labelled: bool,
    merchandise: Sequence[str] | None = None,
    compat: bool = True,
    bucket_width: int = bids.TIME_BUCKET,
    order=(bids.TIME, bids.BID),
    fill_means: DataFrame | None = None,
) -> DataFrame:
    """The feature table of ``roster`` (see the module docstring).

    ``merchandise`` fixes the flag columns (pass the training values when
    scoring); by default they are the log's values. Missing statistics are
    filled from ``fill_means`` (one row of column means, usually those of the
    training table) when given.
    """
    if merchandise is None:
        merchandise = activity.category_values(log, "merchandise")
    parts, flags = bidder_aggregates(log, merchandise, compat, bucket_width, order)
    head = [KEY, LABEL] if labelled else [KEY]
    # Filling reads the table twice; it is as small as the roster, what it is made from is not.
    out = keep(activity.attach(roster.select(*head), parts, KEY))
    zero = ["no_of_bids", *flags, *bids.DISTINCT_COLUMNS, "mean_bids_per_auction", "no_of_auction_won",
            "ip_entropy", "url_entropy"]
    out = activity.zero_fill(out, zero)
    if fill_means is None:
        if labelled:
            out = imputation.fill_group_mean(out, IMPUTED, LABEL)
        else:
            out = imputation.fill_global_mean(out, IMPUTED)
    else:
        out = out.withColumns(
            {c: F.coalesce(F.col(c), fill_means.agg(F.first(c)).scalar()) for c in IMPUTED}
        )
    counts = ["no_of_bids", *flags, *bids.DISTINCT_COLUMNS, "mean_bids_per_auction", "no_of_auction_won"]
    body = [F.col(quoted(c)).cast("double").alias(c) for c in counts]
    body += [F.col(c).cast("double") for c in RESP + OWN + ["ip_entropy", "url_entropy"] + BIDS + TIMES]
    return out.select(*([F.col(LABEL)] if labelled else []), *body, F.col(KEY))


def train_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the labelled roster (class-mean filling)."""
    return bidder_features(bids._log(spark, data_dir), tables.train_roster(spark, data_dir), labelled=True)


def test_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the unlabelled roster (table-mean filling)."""
    return bidder_features(bids._log(spark, data_dir), tables.test_roster(spark, data_dir), labelled=False)


def write_feature_tables(spark: SparkSession, data_dir: str, train_path: str, test_path: str) -> None:
    """Build both feature tables with the same flag columns and write them."""
    log = bids._log(spark, data_dir)
    values = activity.category_values(log, "merchandise")
    bidder_features(log, tables.train_roster(spark, data_dir), True, values).write.mode("overwrite").parquet(train_path)
    bidder_features(log, tables.test_roster(spark, data_dir), False, values).write.mode("overwrite").parquet(test_path)
