"""Reference SQL (DuckDB dialect) stating what the bid-log queries return.

Each constant is a complete statement over the raw tables, registered as
views under their own names; the tests run them and compare the answers
with the Spark jobs in :mod:`bidwatch.plans.bids`.
"""


def _missing(col: str) -> str:
    return (
        f"CASE WHEN {col} IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') "
        f"THEN NULL ELSE {col} END AS {col}"
    )


_TEXT = ["bidder_id", "auction", "merchandise", "device", "country", "ip", "url"]

# The cleaned log: tokens read as NULL, one row per bid_id, bidder and time present.
CLEAN_LOG_CTE = f"""
WITH tokens AS (
  SELECT bid_id, {_missing('bidder_id')}, {_missing('auction')}, {_missing('merchandise')},
         {_missing('device')}, time, {_missing('country')}, {_missing('ip')}, {_missing('url')}
  FROM bid_log
),
log AS (
  SELECT * FROM tokens
  WHERE bidder_id IS NOT NULL AND time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY bidder_id, auction, time) = 1
)
"""

BID_COUNTS = CLEAN_LOG_CTE + """
SELECT bidder_id, count(*) AS no_of_bids FROM log GROUP BY bidder_id
"""

MERCHANDISE_VALUES = CLEAN_LOG_CTE + """
SELECT merchandise,
       CAST(row_number() OVER (ORDER BY merchandise) AS INTEGER) AS position,
       'merchandise_' || merchandise AS feature
FROM (SELECT DISTINCT merchandise FROM log WHERE merchandise IS NOT NULL)
"""

MERCHANDISE_FLAGS = CLEAN_LOG_CTE + """
SELECT b.bidder_id, m.merchandise,
       CAST(CASE WHEN p.bidder_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS flag
FROM (SELECT DISTINCT bidder_id FROM log) b
CROSS JOIN (SELECT DISTINCT merchandise FROM log WHERE merchandise IS NOT NULL) m
LEFT JOIN (SELECT DISTINCT bidder_id, merchandise FROM log) p
  ON p.bidder_id = b.bidder_id AND p.merchandise = m.merchandise
"""

DISTINCT_COUNTS = CLEAN_LOG_CTE + """
SELECT bidder_id,
       count(DISTINCT auction) AS no_of_auction_participated,
       count(DISTINCT country) AS no_of_country_visited,
       count(DISTINCT device) AS no_of_device,
       count(DISTINCT ip) AS no_of_ip,
       count(DISTINCT url) AS no_of_url
FROM log GROUP BY bidder_id
"""

BIDDER_AUCTION_COUNTS = CLEAN_LOG_CTE + """
SELECT bidder_id, auction, count(*) AS n FROM log WHERE auction IS NOT NULL GROUP BY ALL
"""

MEAN_BIDS_PER_AUCTION = CLEAN_LOG_CTE + """
SELECT bidder_id, avg(n) AS mean_bids_per_auction
FROM (SELECT bidder_id, auction, count(*) AS n FROM log WHERE auction IS NOT NULL GROUP BY ALL)
GROUP BY bidder_id
"""

LAST_BID_PER_AUCTION = CLEAN_LOG_CTE + """
SELECT auction, bid_id, bidder_id, time FROM log
WHERE auction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY auction ORDER BY time DESC, bid_id DESC) = 1
"""

AUCTIONS_WON = CLEAN_LOG_CTE + """
SELECT bidder_id, count(*) AS no_of_auction_won FROM (
  SELECT auction, bidder_id FROM log WHERE auction IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY auction ORDER BY time DESC, bid_id DESC) = 1
) GROUP BY bidder_id
"""

AUCTION_SUMMARY = CLEAN_LOG_CTE + """
, closing AS (
  SELECT auction, bidder_id AS winner FROM log WHERE auction IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY auction ORDER BY time DESC, bid_id DESC) = 1
)
SELECT a.auction, a.n_bids, a.n_bidders, a.first_time, a.last_time, c.winner,
       a.last_time - a.first_time AS span
FROM (
  SELECT auction, count(*) AS n_bids, count(DISTINCT bidder_id) AS n_bidders,
         min(time) AS first_time, max(time) AS last_time
  FROM log WHERE auction IS NOT NULL GROUP BY auction
) a JOIN closing c USING (auction)
"""

_GAPS = """
, gaps AS (
  SELECT *,
    time - lag(time) OVER (PARTITION BY auction ORDER BY time, bid_id) AS resp_time_diff,
    time - lag(time) OVER (PARTITION BY bidder_id ORDER BY time, auction ASC NULLS LAST, bid_id)
      AS time_diff_consecutive
  FROM log
)
"""

RESPONSE_TIMES = CLEAN_LOG_CTE + """
SELECT bid_id, auction, bidder_id, time,
       time - lag(time) OVER (PARTITION BY auction ORDER BY time, bid_id) AS resp_time_diff
FROM log WHERE auction IS NOT NULL
"""

CONSECUTIVE_GAPS = CLEAN_LOG_CTE + """
SELECT bid_id, bidder_id, auction, time,
       time - lag(time) OVER (PARTITION BY bidder_id ORDER BY time, auction ASC NULLS LAST, bid_id)
         AS time_diff_consecutive
FROM log
"""

_COMPLETE = (
    "auction IS NOT NULL AND merchandise IS NOT NULL AND device IS NOT NULL "
    "AND country IS NOT NULL AND ip IS NOT NULL AND url IS NOT NULL"
)

RESPONSE_TIME_STATS = CLEAN_LOG_CTE + _GAPS + f"""
SELECT bidder_id,
       CAST(min(resp_time_diff) AS DOUBLE) AS min_resp_time_diff,
       CAST(max(resp_time_diff) AS DOUBLE) AS max_resp_time_diff,
       avg(resp_time_diff) AS mean_resp_time_diff,
       stddev_samp(resp_time_diff) AS std_resp_time_diff,
       median(CAST(resp_time_diff AS DOUBLE)) AS median_resp_time_diff
FROM gaps WHERE resp_time_diff IS NOT NULL AND {_COMPLETE}
GROUP BY bidder_id
"""

CONSECUTIVE_GAP_STATS = CLEAN_LOG_CTE + _GAPS + f"""
SELECT bidder_id,
       CAST(min(time_diff_consecutive) AS DOUBLE) AS min_time_diff_consecutive,
       CAST(max(time_diff_consecutive) AS DOUBLE) AS max_time_diff_consecutive,
       avg(time_diff_consecutive) AS mean_time_diff_consecutive,
       stddev_samp(time_diff_consecutive) AS std_time_diff_consecutive,
       median(CAST(time_diff_consecutive AS DOUBLE)) AS median_time_diff_consecutive
FROM gaps
WHERE resp_time_diff IS NOT NULL AND time_diff_consecutive IS NOT NULL AND {_COMPLETE}
GROUP BY bidder_id
"""

IP_SHARES = CLEAN_LOG_CTE + """
SELECT p.bidder_id, p.ip, p.n, p.n / t.total AS share
FROM (SELECT bidder_id, ip, count(*) AS n FROM log WHERE ip IS NOT NULL GROUP BY ALL) p
JOIN (SELECT bidder_id, count(*) AS total FROM log GROUP BY ALL) t USING (bidder_id)
"""


def _entropy(col: str) -> str:
    return CLEAN_LOG_CTE + f"""
, shares AS (
  SELECT p.bidder_id, p.n / t.total AS share
  FROM (SELECT bidder_id, {col}, count(*) AS n FROM log WHERE {col} IS NOT NULL GROUP BY ALL) p
  JOIN (SELECT bidder_id, count(*) AS total FROM log GROUP BY ALL) t USING (bidder_id)
)
SELECT b.bidder_id, coalesce(0.0 - sum(s.share * log2(s.share)), 0.0) AS {col}_entropy
FROM (SELECT DISTINCT bidder_id FROM log) b LEFT JOIN shares s USING (bidder_id)
GROUP BY b.bidder_id
"""


IP_ENTROPY = _entropy("ip")
URL_ENTROPY = _entropy("url")

BIDS_PER_AUCTION_STATS = CLEAN_LOG_CTE + """
SELECT bidder_id,
       CAST(min(n) AS DOUBLE) AS min_bids, CAST(max(n) AS DOUBLE) AS max_bids,
       avg(n) AS mean_bids, stddev_samp(n) AS median_bids, median(CAST(n AS DOUBLE)) AS std_bids
FROM (SELECT bidder_id, auction, count(*) AS n FROM log WHERE auction IS NOT NULL GROUP BY ALL)
GROUP BY bidder_id
"""

BID_TIME_STATS = CLEAN_LOG_CTE + """
, origin AS (SELECT min(time) AS t0 FROM log)
SELECT bidder_id,
       CAST(min(time) AS DOUBLE) AS min_bids_price_by_time,
       CAST(max(time) AS DOUBLE) AS max_bids_price_by_time,
       avg(time) AS mean_bids_price_by_time,
       stddev_samp(CAST(time - t0 AS DOUBLE)) AS std_bids_price_by_time,
       median(CAST(time - t0 AS DOUBLE)) + CAST(t0 AS DOUBLE) AS median_bids_price_by_time
FROM log, origin GROUP BY bidder_id, t0
"""

ORDERED_BID_LOG = CLEAN_LOG_CTE + """
SELECT row_number() OVER (ORDER BY time, bid_id) AS position,
       bid_id, bidder_id, auction, merchandise, device, time, country, ip, url
FROM log
"""

LOG_HISTOGRAM = CLEAN_LOG_CTE + """
, v AS (SELECT ln(count(*)) AS v FROM log GROUP BY bidder_id),
top AS (SELECT max(v) AS top FROM v),
binned AS (
  SELECT CASE WHEN top = 0 THEN 0 ELSE least(CAST(floor(v / top * 50) AS BIGINT), 49) END AS bin
  FROM v, top
)
SELECT CAST(b.range AS INTEGER) AS bin, b.range * top / 50 AS lo, (b.range + 1) * top / 50 AS hi,
       (SELECT count(*) FROM binned WHERE binned.bin = b.range) AS n
FROM range(0, 50) b, top
"""

STREAM_BID_COUNTS = CLEAN_LOG_CTE + """
SELECT bidder_id, count(*) AS no_of_bids,
       count(DISTINCT auction) AS no_of_auction_participated,
       count(DISTINCT country) AS no_of_country_visited,
       count(DISTINCT device) AS no_of_device,
       count(DISTINCT ip) AS no_of_ip,
       count(DISTINCT url) AS no_of_url
FROM log GROUP BY bidder_id
"""

STREAM_GAP_STATS = CLEAN_LOG_CTE + _GAPS + f"""
, resp AS (
  SELECT bidder_id,
         CAST(min(resp_time_diff) AS DOUBLE) AS min_resp_time_diff,
         CAST(max(resp_time_diff) AS DOUBLE) AS max_resp_time_diff,
         avg(resp_time_diff) AS mean_resp_time_diff,
         stddev_samp(resp_time_diff) AS std_resp_time_diff,
         median(CAST(resp_time_diff AS DOUBLE)) AS median_resp_time_diff
  FROM gaps WHERE resp_time_diff IS NOT NULL AND {_COMPLETE} GROUP BY bidder_id
),
own AS (
  SELECT bidder_id,
         CAST(min(time_diff_consecutive) AS DOUBLE) AS min_time_diff_consecutive,
         CAST(max(time_diff_consecutive) AS DOUBLE) AS max_time_diff_consecutive,
         avg(time_diff_consecutive) AS mean_time_diff_consecutive,
         stddev_samp(time_diff_consecutive) AS std_time_diff_consecutive,
         median(CAST(time_diff_consecutive AS DOUBLE)) AS median_time_diff_consecutive
  FROM gaps
  WHERE resp_time_diff IS NOT NULL AND time_diff_consecutive IS NOT NULL AND {_COMPLETE}
  GROUP BY bidder_id
)
SELECT coalesce(resp.bidder_id, own.bidder_id) AS bidder_id,
       min_resp_time_diff, max_resp_time_diff, mean_resp_time_diff, std_resp_time_diff, median_resp_time_diff,
       min_time_diff_consecutive, max_time_diff_consecutive, mean_time_diff_consecutive,
       std_time_diff_consecutive, median_time_diff_consecutive
FROM resp FULL JOIN own USING (bidder_id)
"""
