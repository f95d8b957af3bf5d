"""Reference SQL (DuckDB dialect) stating what the reports for reviewers return."""

from bidwatch.plans.bids_sql import CLEAN_LOG_CTE

AUCTIONS_WON_BY_BOTS = CLEAN_LOG_CTE + """
, bots AS (SELECT DISTINCT bidder_id FROM bidder_train WHERE outcome = 1),
marked AS (
  SELECT auction, bidder_id, bid_id, time, bidder_id IN (SELECT bidder_id FROM bots) AS bot
  FROM log WHERE auction IS NOT NULL
),
closing AS (
  SELECT * FROM marked QUALIFY row_number() OVER (PARTITION BY auction ORDER BY time DESC, bid_id DESC) = 1
),
others AS (
  SELECT * FROM marked WHERE NOT bot
  QUALIFY row_number() OVER (PARTITION BY auction ORDER BY time DESC, bid_id DESC) = 1
),
sizes AS (
  SELECT auction, count(*) AS bids, count(*) FILTER (WHERE bot) AS bot_bids FROM marked GROUP BY auction
)
SELECT c.auction, c.bidder_id AS winner, s.bids, s.bot_bids,
       o.bidder_id AS next_winner, o.bid_id AS next_bid_id, o.time AS next_time
FROM closing c JOIN sizes s ON s.auction = c.auction LEFT JOIN others o ON o.auction = c.auction
WHERE c.bot
"""

FEATURE_STANDING = """
WITH known AS (
  UNPIVOT (SELECT outcome, CAST(COLUMNS(* EXCLUDE (bidder_id, outcome)) AS DOUBLE) FROM features_train)
  ON COLUMNS(* EXCLUDE (outcome)) INTO NAME feature VALUE value
),
asked AS (
  SELECT * FROM (SELECT bidder_id, CAST(COLUMNS(* EXCLUDE (bidder_id)) AS DOUBLE) FROM features_test)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (bidder_id))))
),
places AS (
  SELECT a.feature, a.value,
         avg(CASE WHEN k.value < a.value THEN 1 WHEN k.value = a.value THEN 0.5 ELSE 0 END) FILTER (WHERE k.outcome = 0) AS people_share,
         avg(CASE WHEN k.value < a.value THEN 1 WHEN k.value = a.value THEN 0.5 ELSE 0 END) FILTER (WHERE k.outcome = 1) AS bot_share
  FROM (SELECT DISTINCT feature, value FROM asked WHERE NOT isnan(value)) a
  JOIN (SELECT * FROM known WHERE NOT isnan(value)) k ON k.feature = a.feature
  GROUP BY a.feature, a.value
)
SELECT a.bidder_id, a.feature, CASE WHEN NOT isnan(a.value) THEN a.value END AS value, people_share, bot_share
FROM asked a LEFT JOIN places p ON p.feature = a.feature AND p.value = a.value
"""
