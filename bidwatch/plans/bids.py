"""Queries over the cleaned bid log: activity, winners, gaps, entropy.

Every function here takes the *cleaned* log (see
:func:`bidwatch.sources.bid_log.clean_bid_log`); the ``*_job`` forms read a
folder. Winners and response times always use every bidder in the log,
whether or not it is in a roster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidwatch.operators import activity, entropy, sequence, summaries
from bidwatch.operators.profiling import log_histogram
from bidwatch.plans import tables
from bidwatch.session import stored
from bidwatch.sources.bid_log import clean_rarely_repeated

KEY = "bidder_id"
AUCTION = "auction"
TIME = "time"
BID = "bid_id"
LOG_COLUMNS = ["bid_id", "bidder_id", "auction", "merchandise", "device", "time", "country", "ip", "url"]
# Bid times are nanoseconds; gaps are found inside one-minute buckets.
TIME_BUCKET = 60 * 1_000_000_000
# Position numbering counts rows per one-second bucket.
POSITION_BUCKET = 1_000_000_000

DISTINCT_COLUMNS = {
    "no_of_auction_participated": "auction",
    "no_of_country_visited": "country",
    "no_of_device": "device",
    "no_of_ip": "ip",
    "no_of_url": "url",
}
MERCHANDISE_PREFIX = "merchandise_"


# ---------------------------------------------------------------- counts


def bid_counts(log: DataFrame) -> DataFrame:
    return activity.count_per_key(log, KEY, "no_of_bids").select(
        KEY, F.col("no_of_bids").cast("bigint")
    )


def merchandise_values(log: DataFrame) -> DataFrame:
    return activity.category_table(log, "merchandise", MERCHANDISE_PREFIX)


def merchandise_flags(log: DataFrame) -> DataFrame:
    return activity.category_flags_long(log, KEY, "merchandise")


def distinct_counts(log: DataFrame) -> DataFrame:
    return activity.distinct_counts(log, KEY, DISTINCT_COLUMNS)


def bidder_auction_counts(log: DataFrame) -> DataFrame:
    return activity.pair_counts(log, KEY, AUCTION, "n").select(KEY, AUCTION, F.col("n").cast("bigint"))


def mean_bids_per_auction(log: DataFrame) -> DataFrame:
    return activity.mean_per_key(bidder_auction_counts(log), KEY, "n", "mean_bids_per_auction")


def last_bid_per_auction(log: DataFrame, order=(TIME, BID)) -> DataFrame:
    return activity.last_per_group(log, AUCTION, list(order), [BID, KEY, TIME]).select(
        AUCTION, BID, KEY, TIME
    )


def auctions_won(log: DataFrame, order=(TIME, BID)) -> DataFrame:
    return activity.wins_per_key(last_bid_per_auction(log, order), KEY, "no_of_auction_won").select(
        KEY, F.col("no_of_auction_won").cast("bigint")
    )


def auction_summary(log: DataFrame) -> DataFrame:
    per_auction = (
        log.where(F.col(AUCTION).isNotNull())
        .groupBy(AUCTION)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_bids"),
            F.count_distinct(KEY).cast("bigint").alias("n_bidders"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
            F.max(F.struct(TIME, BID, KEY)).alias("_close"),
        )
    )
    return per_auction.select(
        AUCTION,
        "n_bids",
        "n_bidders",
        "first_time",
        "last_time",
        F.col("_close")[KEY].alias("winner"),
        (F.col("last_time") - F.col("first_time")).alias("span"),
    )


# ------------------------------------------------------------------ gaps


def with_gaps(log: DataFrame, bucket_width: int = TIME_BUCKET) -> DataFrame:
    """The log with ``resp_time_diff`` (within auction, by time then bid_id)
    and ``time_diff_consecutive`` (within bidder, by time, auction, bid_id)."""
    g = sequence.gap_to_previous(log, [AUCTION], TIME, [TIME, BID], bucket_width, "resp_time_diff")
    return sequence.gap_to_previous(
        g, [KEY], TIME, [F.col(TIME), F.col(AUCTION).asc_nulls_last(), F.col(BID)],
        bucket_width, "time_diff_consecutive",
    )


def response_times(log: DataFrame, bucket_width: int = TIME_BUCKET) -> DataFrame:
    g = sequence.gap_to_previous(
        log.where(F.col(AUCTION).isNotNull()), [AUCTION], TIME, [TIME, BID], bucket_width, "resp_time_diff"
    )
    return g.select(BID, AUCTION, KEY, TIME, "resp_time_diff")


def consecutive_gaps(log: DataFrame, bucket_width: int = TIME_BUCKET) -> DataFrame:
    g = sequence.gap_to_previous(
        log, [KEY], TIME, [F.col(TIME), F.col(AUCTION).asc_nulls_last(), F.col(BID)],
        bucket_width, "time_diff_consecutive",
    )
    return g.select(BID, KEY, AUCTION, TIME, "time_diff_consecutive")


def _complete_row(df: DataFrame) -> F.Column:
    cond = F.lit(True)
    for c in LOG_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def kept_gaps(
    log: DataFrame, compat: bool = True, bucket_width: int = TIME_BUCKET, own: bool = True
) -> DataFrame:
    """The log with both gaps and the two keep-flags of the gap summaries.

    With ``compat`` a bid is summarised only if its whole row is present,
    and own gaps additionally need a response gap (so the first bid of each
    auction is dropped from both). Without it, each summary requires only
    its own gap. With ``own`` false only the response gap is computed (the
    own-gap column stays NULL), for jobs that summarise response times alone.
    """
    log = log.select(KEY, AUCTION, TIME, BID, _complete_row(log).alias("_complete"))
    if own:
        g = with_gaps(log, bucket_width)
    else:
        g = sequence.gap_to_previous(log, [AUCTION], TIME, [TIME, BID], bucket_width, "resp_time_diff").withColumn(
            "time_diff_consecutive", F.lit(None).cast("bigint")
        )
    if compat:
        keep_resp = F.col("_complete") & F.col("resp_time_diff").isNotNull()
        keep_own = keep_resp & F.col("time_diff_consecutive").isNotNull()
    else:
        keep_resp = F.col("resp_time_diff").isNotNull()
        keep_own = F.col("time_diff_consecutive").isNotNull()
    return g.select(
        KEY,
        F.when(keep_resp, F.col("resp_time_diff")).alias("resp_time_diff"),
        F.when(keep_own, F.col("time_diff_consecutive")).alias("time_diff_consecutive"),
    )


def response_time_stats(log: DataFrame, compat: bool = True) -> DataFrame:
    kept = stored(kept_gaps(log, compat, own=False), "gaps")
    return summaries.summary_stats(kept, KEY, "resp_time_diff", summaries.stats5_names("resp_time_diff"), shift=False)


def consecutive_gap_stats(log: DataFrame, compat: bool = True) -> DataFrame:
    kept = stored(kept_gaps(log, compat), "gaps")
    return summaries.summary_stats(
        kept, KEY, "time_diff_consecutive", summaries.stats5_names("time_diff_consecutive"), shift=False
    )


def approx_gap_medians(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median gaps from a mergeable sketch (rank error 1/accuracy)."""
    kept = kept_gaps(log, True)
    return (
        kept.groupBy(KEY)
        .agg(
            F.percentile_approx("resp_time_diff", 0.5, accuracy).alias("median_resp_time_diff"),
            F.percentile_approx("time_diff_consecutive", 0.5, accuracy).alias("median_time_diff_consecutive"),
        )
        .where(F.col("median_resp_time_diff").isNotNull() | F.col("median_time_diff_consecutive").isNotNull())
    )


# --------------------------------------------------------------- entropy


def ip_shares(log: DataFrame) -> DataFrame:
    return entropy.value_shares(log, KEY, "ip")


def ip_entropy(log: DataFrame) -> DataFrame:
    return entropy.entropy(log, KEY, "ip", "ip_entropy")


def url_entropy(log: DataFrame) -> DataFrame:
    return entropy.entropy(log, KEY, "url", "url_entropy")


# ---------------------------------------------------------- distributions


def bids_per_auction_stats(log: DataFrame, compat: bool = True) -> DataFrame:
    """Stats of per-auction bid counts; with ``compat`` the median and the
    standard deviation trade names, as the original feature files have them."""
    names = {"min": "min_bids", "max": "max_bids", "mean": "mean_bids"}
    if compat:
        names.update(std="median_bids", median="std_bids")
    else:
        names.update(std="std_bids", median="median_bids")
    stats = summaries.summary_stats(bidder_auction_counts(log), KEY, "n", names, shift=False)
    return stats.select(KEY, "min_bids", "max_bids", "mean_bids", "median_bids", "std_bids")


def bid_time_stats(log: DataFrame) -> DataFrame:
    return summaries.summary_stats(log, KEY, TIME, summaries.stats5_names("bids_price_by_time"), shift=True)


def ordered_bid_log(log: DataFrame, bucket_width: int = POSITION_BUCKET) -> DataFrame:
    """The log with ``position``, its 1-based rank by (time, bid_id).

    Rows are numbered inside time buckets (one window partition per bucket)
    and offset by the row count of all earlier buckets. The offset table has
    one row per bucket, so its single running sum is bounded by the time
    span over the bucket width, not by the number of bids.
    """
    b = "_pos_bucket"
    with_b = log.withColumn(b, F.expr(f"`{TIME}` div {int(bucket_width)}"))
    local = with_b.withColumn("_pos_local", F.row_number().over(Window.partitionBy(b).orderBy(TIME, BID)))
    sizes = with_b.groupBy(b).agg(F.count(F.lit(1)).alias("_pos_n"))
    offsets = sizes.select(
        b, (F.sum("_pos_n").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1))).alias("_pos_off")
    )
    out = local.join(offsets, on=b, how="left")
    position = (F.coalesce(F.col("_pos_off"), F.lit(0)) + F.col("_pos_local")).cast("bigint")
    return out.select(position.alias("position"), *LOG_COLUMNS)


def bid_count_histogram(log: DataFrame, bins: int = 50) -> DataFrame:
    counts = bid_counts(log)
    return log_histogram(counts, "no_of_bids", bins=bins)


def approx_distinct_counts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the five distinct counts (relative standard
    deviation ``rsd``); a bidder without values gets an exact 0.

    The sketch of a bidder with few values holds just those, so the work grows
    with the bids and not with bidders times the size of a full sketch.
    """
    registers = math.ceil(math.log2((1.04 / rsd) ** 2))
    return log.groupBy(KEY).agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(src, registers)).cast("bigint").alias(out)
            for out, src in DISTINCT_COLUMNS.items()
        ]
    )


# --------------------------------------------------------------- folder jobs


def _log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The cleaned log, materialised once in the shared folder.

    Every aggregate of a job reads this copy, so the raw log is scanned and
    de-duplicated once per job instead of once per branch of the plan.
    """
    log = clean_rarely_repeated(tables.raw_bid_log(spark, data_dir))
    return stored(log.select(*columns) if columns else log, "bid-log")


def _log_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned log for jobs that read it in a single pass (no copy kept)."""
    return tables.bid_log(spark, data_dir)


def bid_counts_job(spark, data_dir):
    return bid_counts(_log_once(spark, data_dir))


def merchandise_values_job(spark, data_dir):
    return merchandise_values(_log_once(spark, data_dir))


def merchandise_flags_job(spark, data_dir):
    return merchandise_flags(_log(spark, data_dir, KEY, "merchandise"))


def distinct_counts_job(spark, data_dir):
    return distinct_counts(_log(spark, data_dir, KEY, *DISTINCT_COLUMNS.values()))


def bidder_auction_counts_job(spark, data_dir):
    return bidder_auction_counts(_log_once(spark, data_dir))


def mean_bids_per_auction_job(spark, data_dir):
    return mean_bids_per_auction(_log_once(spark, data_dir))


def last_bid_per_auction_job(spark, data_dir):
    return last_bid_per_auction(_log_once(spark, data_dir))


def auctions_won_job(spark, data_dir):
    return auctions_won(_log_once(spark, data_dir))


def auction_summary_job(spark, data_dir):
    return auction_summary(_log_once(spark, data_dir))


def response_times_job(spark, data_dir):
    return response_times(_log(spark, data_dir, BID, AUCTION, KEY, TIME))


def consecutive_gaps_job(spark, data_dir):
    return consecutive_gaps(_log(spark, data_dir, BID, AUCTION, KEY, TIME))


def response_time_stats_job(spark, data_dir):
    return response_time_stats(_log(spark, data_dir))


def consecutive_gap_stats_job(spark, data_dir):
    return consecutive_gap_stats(_log(spark, data_dir))


def approx_gap_medians_job(spark, data_dir):
    return approx_gap_medians(_log(spark, data_dir))


def ip_shares_job(spark, data_dir):
    return ip_shares(_log_once(spark, data_dir))


def ip_entropy_job(spark, data_dir):
    return ip_entropy(_log_once(spark, data_dir))


def url_entropy_job(spark, data_dir):
    return url_entropy(_log_once(spark, data_dir))


def bids_per_auction_stats_job(spark, data_dir):
    return bids_per_auction_stats(_log(spark, data_dir, KEY, AUCTION))


def bid_time_stats_job(spark, data_dir):
    return bid_time_stats(_log(spark, data_dir, KEY, "time"))


def ordered_bid_log_job(spark, data_dir):
    return ordered_bid_log(_log(spark, data_dir))


def log_histogram_job(spark, data_dir):
    return bid_count_histogram(_log(spark, data_dir, KEY))


def approx_distinct_counts_job(spark, data_dir):
    return approx_distinct_counts(_log(spark, data_dir, KEY, *DISTINCT_COLUMNS.values()))
