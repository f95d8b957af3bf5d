"""Reference SQL (DuckDB dialect) for the cleaning and roster queries."""

from bidwatch.plans.bids_sql import CLEAN_LOG_CTE, _missing

BID_LOG_CLEAN = CLEAN_LOG_CTE + """
SELECT * FROM log
"""

BID_LOG_QUARANTINE = """
SELECT bid_id,
       CASE WHEN bool_or(bidder_id IS NULL) THEN 'missing bidder_id' ELSE 'missing time' END AS reason,
       count(*) AS copies
FROM (SELECT bid_id, """ + _missing("bidder_id") + """, time FROM bid_log)
GROUP BY bid_id
HAVING bool_or(bidder_id IS NULL) OR bool_or(time IS NULL)
"""

TRAIN_ROSTER_CLEAN = """
SELECT DISTINCT bidder_id, payment_account, address, outcome
FROM bidder_train WHERE outcome IN (0.0, 1.0)
"""

TEST_ROSTER_CLEAN = """
SELECT DISTINCT bidder_id, payment_account, address FROM bidder_test
"""

_ROSTERS = """
, train AS (SELECT DISTINCT bidder_id FROM bidder_train WHERE outcome IN (0.0, 1.0)),
test AS (SELECT DISTINCT bidder_id FROM bidder_test),
counts AS (SELECT bidder_id, count(*) AS n FROM log GROUP BY bidder_id)
"""

TRAIN_ROSTER_REJECTS = """
SELECT bidder_id, any_value(payment_account) AS payment_account, any_value(address) AS address,
       first(outcome) AS outcome, count(*) AS copies
FROM bidder_train
WHERE bidder_id IS NOT NULL AND (outcome IS NULL OR outcome NOT IN (0.0, 1.0))
GROUP BY bidder_id
"""

ROSTER_COVERAGE = CLEAN_LOG_CTE + _ROSTERS + """
SELECT 'train' AS cohort, count(*) AS bidders, count(c.n) AS with_bids, coalesce(sum(c.n), 0)::BIGINT AS bids
FROM train LEFT JOIN counts c USING (bidder_id)
UNION ALL
SELECT 'test', count(*), count(c.n), coalesce(sum(c.n), 0)::BIGINT
FROM test LEFT JOIN counts c USING (bidder_id)
UNION ALL
SELECT 'log_only', count(*), count(*), coalesce(sum(n), 0)::BIGINT FROM counts
WHERE bidder_id NOT IN (SELECT bidder_id FROM bidder_train UNION SELECT bidder_id FROM bidder_test)
"""

BIDDER_ACTIVITY = CLEAN_LOG_CTE + _ROSTERS + """
, won AS (
  SELECT bidder_id, count(*) AS w FROM (
    SELECT auction, bidder_id FROM log WHERE auction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY auction ORDER BY time DESC, bid_id DESC) = 1
  ) GROUP BY bidder_id
),
members AS (SELECT bidder_id, 'train' AS roster FROM train UNION ALL SELECT bidder_id, 'test' FROM test)
SELECT m.bidder_id, m.roster, coalesce(c.n, 0) AS no_of_bids, coalesce(w.w, 0) AS no_of_auction_won
FROM members m LEFT JOIN counts c USING (bidder_id) LEFT JOIN won w USING (bidder_id)
"""

MERCHANDISE_BOT_SHARE = CLEAN_LOG_CTE + """
, train AS (SELECT DISTINCT bidder_id, outcome FROM bidder_train WHERE outcome IN (0.0, 1.0)),
vals AS (SELECT DISTINCT merchandise FROM log WHERE merchandise IS NOT NULL),
flagged AS (
  SELECT p.merchandise, count(*) AS bidders, sum(CASE WHEN t.outcome = 1.0 THEN 1 ELSE 0 END) AS bots
  FROM (SELECT DISTINCT bidder_id, merchandise FROM log WHERE merchandise IS NOT NULL) p
  JOIN train t USING (bidder_id) GROUP BY p.merchandise
)
SELECT v.merchandise, coalesce(f.bidders, 0) AS bidders, coalesce(f.bots, 0)::BIGINT AS bots,
       CASE WHEN coalesce(f.bidders, 0) > 0 THEN f.bots / f.bidders END AS bot_share
FROM vals v LEFT JOIN flagged f USING (merchandise)
"""
