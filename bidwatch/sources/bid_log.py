"""The bid log: declared schema, missing-value tokens, re-delivered copies.

Every bid job reads the *cleaned* log: one row per ``bid_id``, with the
missing-value tokens of text columns read as NULL and bids lacking a bidder
or a time set aside. Re-delivered copies of a bid are identical, so any copy
serves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bidwatch.functions.columns import MISSING_TOKENS, null_if_missing
from bidwatch.session import stored
from bidwatch.sources.schemas import read_declared

BID_LOG_SCHEMA = StructType(
    [
        StructField("bid_id", LongType()),
        StructField("bidder_id", StringType()),
        StructField("auction", StringType()),
        StructField("merchandise", StringType()),
        StructField("device", StringType()),
        StructField("time", LongType()),
        StructField("country", StringType()),
        StructField("ip", StringType()),
        StructField("url", StringType()),
    ]
)

# So many bid ids fit into the memory of every executor.
FEW_REPEATED = 2_000_000

TEXT_COLUMNS = [f.name for f in BID_LOG_SCHEMA.fields if isinstance(f.dataType, StringType)]


def read_bid_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw log under the declared schema, columns bound by position."""
    return read_declared(spark, path, BID_LOG_SCHEMA, fmt)


def map_missing_tokens(df: DataFrame, columns=None, tokens=MISSING_TOKENS) -> DataFrame:
    """Read the missing-value tokens of the given text columns as NULL."""
    columns = TEXT_COLUMNS if columns is None else list(columns)
    return df.withColumns({c: null_if_missing(c, tokens) for c in columns if c in df.columns})


def bid_copies(raw: DataFrame) -> DataFrame:
    """One row per ``bid_id`` with its values and ``copies``, the delivered row count.

    A single hash aggregation keyed by ``bid_id``; ids are unique per bid, so
    the shuffle is even however skewed bidders or auctions are.
    """
    cols = [c for c in raw.columns if c != "bid_id"]
    return raw.groupBy("bid_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    )


def clean_bid_log(raw: DataFrame) -> DataFrame:
    """The cleaned log: tokens to NULL, one row per bid, bidder and time present.

    Few bids have copies, so looking for them before the shuffle would only sort
    the whole log once more.
    """
    return (
        map_missing_tokens(raw)
        .repartition("bid_id")
        .dropDuplicates(["bid_id"])
        .where(F.col("bidder_id").isNotNull() & F.col("time").isNotNull())
    )


def clean_rarely_repeated(raw: DataFrame, few: int = FEW_REPEATED) -> DataFrame:
    """The cleaned log, shuffling only the bids that have copies if they are ``few``.

    Looks for them at once, which moves nothing but the bid ids.
    """
    ids = raw.groupBy(F.col("bid_id").alias("_copied")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_copied")
    copied = stored(ids, "copied-bids")
    if copied.count() > few:
        return clean_bid_log(raw)
    same = F.col("bid_id").eqNullSafe(F.col("_copied"))
    single = map_missing_tokens(raw.join(F.broadcast(copied), same, "left_anti"))
    return single.where("bidder_id is not null and time is not null").unionByName(
        clean_bid_log(raw.join(F.broadcast(copied), same, "left_semi"))
    )


def quarantined_bids(raw: DataFrame) -> DataFrame:
    """Bids the cleaned log leaves out, with the reason and their copy count."""
    per_bid = bid_copies(map_missing_tokens(raw, ["bidder_id"]))
    return per_bid.where(F.col("bidder_id").isNull() | F.col("time").isNull()).select(
        "bid_id",
        F.when(F.col("bidder_id").isNull(), F.lit("missing bidder_id"))
        .otherwise(F.lit("missing time"))
        .alias("reason"),
        F.col("copies").cast("bigint").alias("copies"),
    )


def write_clean_log(raw: DataFrame, clean_path: str, rejects_path: str | None = None) -> None:
    """Write the cleaned log (and optionally the rejects), replacing earlier output."""
    clean_bid_log(raw).write.mode("overwrite").parquet(clean_path)
    if rejects_path:
        quarantined_bids(raw).write.mode("overwrite").parquet(rejects_path)
