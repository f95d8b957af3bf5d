"""Reference SQL (DuckDB dialect) for the feature-table queries.

The statements use DuckDB's ``COLUMNS`` and ``UNPIVOT`` so that they follow
whatever feature columns the tables have.
"""

_FEATS = "COLUMNS(* EXCLUDE (bidder_id, outcome))"
_TEST_FEATS = "COLUMNS(* EXCLUDE (bidder_id))"

_POSITIONS = """
positions AS (
  SELECT column_name AS feature, CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position
  FROM information_schema.columns
  WHERE table_name = 'features_train' AND column_name NOT IN ('bidder_id', 'outcome')
)
"""

# Labelled rows, NULLs filled with the class mean; unlabelled rows with the table mean.
FILLED_CTE = f"""
WITH filled AS (
  SELECT bidder_id, outcome, coalesce({_FEATS}, avg({_FEATS}) OVER (PARTITION BY outcome))
  FROM features_train
),
filled_test AS (
  SELECT bidder_id, coalesce({_TEST_FEATS}, avg({_TEST_FEATS}) OVER ())
  FROM features_test
),
{_POSITIONS}
"""

_STD = ["std_resp_time_diff", "std_time_diff_consecutive", "std_bids", "std_bids_price_by_time"]


def _fill(agg: str, over: str) -> str:
    return ", ".join(f"coalesce({c}, {agg}({c}) OVER ({over})) AS {c}" for c in _STD)


IMPUTE_CLASS_MEAN = f"SELECT bidder_id, outcome, {_fill('avg', 'PARTITION BY outcome')} FROM features_train"
IMPUTE_TEST_MEAN = f"SELECT bidder_id, {_fill('avg', '')} FROM features_test"
IMPUTE_CLASS_MEDIAN = f"SELECT bidder_id, outcome, {_fill('median', 'PARTITION BY outcome')} FROM features_train"
IMPUTE_TEST_MEDIAN = f"SELECT bidder_id, {_fill('median', '')} FROM features_test"

CLASS_MEANS = f"""
WITH t AS (SELECT outcome, {_FEATS} FROM features_train),
u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (outcome)))))
SELECT outcome, feature, count(*) AS rows, count(value) AS filled, avg(value) AS mean
FROM u GROUP BY outcome, feature
"""

CHI2_SCORES = FILLED_CTE + f"""
, long AS (
  UNPIVOT (SELECT outcome, {_FEATS} FROM filled) ON COLUMNS(* EXCLUDE (outcome)) INTO NAME feature VALUE value
),
classes AS (SELECT outcome, count(*) AS rows FROM filled GROUP BY outcome),
shift AS (SELECT feature, min(value) AS m, sum(value) AS total FROM long GROUP BY feature),
per_class AS (
  SELECT l.feature, l.outcome, sum(l.value - s.m) AS d FROM long l JOIN shift s USING (feature)
  GROUP BY l.feature, l.outcome
),
grid AS (
  SELECT f.feature, c.outcome, c.rows, c.rows / sum(c.rows) OVER (PARTITION BY f.feature) AS share,
         coalesce(p.d, 0) AS d, s.total
  FROM shift s CROSS JOIN classes c
  JOIN (SELECT DISTINCT feature FROM long) f USING (feature)
  LEFT JOIN per_class p ON p.feature = f.feature AND p.outcome = c.outcome
),
terms AS (
  SELECT feature, total, d - share * sum(d) OVER (PARTITION BY feature) AS diff, total * share AS e
  FROM grid
)
SELECT t.feature, p.position,
       CASE WHEN any_value(t.total) <> 0 THEN sum(t.diff * t.diff / t.e) END AS score
FROM terms t JOIN positions p USING (feature)
GROUP BY t.feature, p.position
"""

_RANKED = CHI2_SCORES.replace(
    "SELECT t.feature, p.position,", ", scored AS (SELECT t.feature, p.position,"
).rstrip() + """)
, ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, position) AS INTEGER) AS rank
  FROM scored
)
"""

TOP_K_FEATURES = _RANKED + "SELECT feature, score, rank FROM ranked WHERE rank <= 30"
DROPPED_FEATURES = _RANKED + "SELECT feature, score FROM ranked WHERE rank > 30"
FEATURE_SELECTION_REPORT = _RANKED + "SELECT feature, position, score, rank, rank <= 30 AS kept FROM ranked"

SELECT_K_BEST = _RANKED + f"""
, chosen AS (SELECT feature FROM ranked WHERE rank <= 30)
, tr_long AS (SELECT * FROM filled UNPIVOT INCLUDE NULLS (value FOR feature IN ({_FEATS}))),
te_long AS (SELECT * FROM filled_test UNPIVOT INCLUDE NULLS (value FOR feature IN ({_TEST_FEATS})))
SELECT 'train' AS split, bidder_id, outcome, feature, value
FROM tr_long WHERE feature IN (SELECT feature FROM chosen)
UNION ALL
SELECT 'test', bidder_id, CAST(NULL AS DOUBLE), feature, value
FROM te_long WHERE feature IN (SELECT feature FROM chosen)
"""

FEATURE_AUC = FILLED_CTE + f"""
, long AS (
  UNPIVOT (SELECT outcome, {_FEATS} FROM filled) ON COLUMNS(* EXCLUDE (outcome)) INTO NAME feature VALUE value
),
per_value AS (
  SELECT feature, value, sum(CASE WHEN outcome = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN outcome = 1 THEN 0 ELSE 1 END) AS neg
  FROM long GROUP BY feature, value
),
run AS (
  SELECT *, sum(neg) OVER (PARTITION BY feature ORDER BY value
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
  FROM per_value
)
SELECT feature,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM run GROUP BY feature
"""

STRATIFIED_FOLDS = """
WITH classes AS (
  SELECT outcome, count(*) AS n, min(bidder_id) AS first FROM features_train GROUP BY outcome
),
offs AS (
  SELECT outcome, n,
         coalesce(sum(n) OVER (ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
  FROM classes
),
sizes AS (
  SELECT outcome,
         n // 4 + CASE WHEN ((0 - o) % 4 + 4) % 4 < n % 4 THEN 1 ELSE 0 END AS s0,
         n // 4 + CASE WHEN ((1 - o) % 4 + 4) % 4 < n % 4 THEN 1 ELSE 0 END AS s1,
         n // 4 + CASE WHEN ((2 - o) % 4 + 4) % 4 < n % 4 THEN 1 ELSE 0 END AS s2
  FROM offs
),
ranked AS (
  SELECT bidder_id, outcome, row_number() OVER (PARTITION BY outcome ORDER BY bidder_id) - 1 AS r
  FROM features_train
)
SELECT bidder_id, r.outcome,
       CAST(CASE WHEN r < s0 THEN 0 WHEN r < s0 + s1 THEN 1 WHEN r < s0 + s1 + s2 THEN 2 ELSE 3 END AS INTEGER)
         AS fold
FROM ranked r JOIN sizes s USING (outcome)
"""

_PROFILED = (
    "no_of_bids, no_of_country_visited, no_of_device, no_of_ip, no_of_url, "
    "no_of_auction_participated, no_of_auction_won, ip_entropy, url_entropy"
)

CLASS_PROFILE = f"""
WITH long AS (
  UNPIVOT (SELECT outcome, {_PROFILED} FROM features_train)
  ON {_PROFILED} INTO NAME feature VALUE x
),
kept AS (SELECT outcome, feature, ln(x) AS v FROM long WHERE x >= 1),
tops AS (SELECT outcome, feature, max(v) AS top FROM kept GROUP BY ALL),
binned AS (
  SELECT k.outcome, k.feature,
         CASE WHEN t.top = 0 THEN 0 ELSE least(CAST(floor(k.v / t.top * 50) AS BIGINT), 49) END AS bin
  FROM kept k JOIN tops t USING (outcome, feature)
),
counts AS (SELECT outcome, feature, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT t.outcome, t.feature, CAST(b.range AS INTEGER) AS bin, b.range * t.top / 50 AS lo,
       (b.range + 1) * t.top / 50 AS hi, coalesce(c.n, 0) AS n
FROM tops t CROSS JOIN range(0, 50) b
LEFT JOIN counts c ON c.outcome = t.outcome AND c.feature = t.feature AND c.bin = b.range
"""

FEATURE_CORRELATION = f"""
WITH centred AS (
  SELECT bidder_id, {_FEATS} - avg({_FEATS}) OVER () FROM features_train
),
long AS (SELECT * FROM centred UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (bidder_id)))))
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN count(a.value * b.value) >= 2 AND stddev_samp(CASE WHEN b.value IS NOT NULL THEN a.value END) > 0
                 AND stddev_samp(CASE WHEN a.value IS NOT NULL THEN b.value END) > 0
            THEN greatest(-1.0, least(1.0, corr(a.value, b.value))) END AS r
FROM long a JOIN long b USING (bidder_id)
GROUP BY a.feature, b.feature
"""

FEATURE_TABLE_CHECKS = f"""
WITH tr0 AS (SELECT outcome, {_FEATS} FROM features_train),
te0 AS (SELECT {_TEST_FEATS} FROM features_test),
tr AS (SELECT * FROM tr0 UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (outcome))))),
te AS (SELECT * FROM te0 UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))),
tr_class AS (
  SELECT feature, outcome, count(*) - count(value) AS nulls, count(value) AS has,
         sum(CASE WHEN value < 0 THEN 1 ELSE 0 END) AS negatives,
         sum(CASE WHEN isnan(value) THEN 1 ELSE 0 END) AS nans
  FROM tr GROUP BY feature, outcome
),
tr_stats AS (
  SELECT 'features_train' AS table_name, feature, true AS present, sum(nulls)::BIGINT AS nulls,
         sum(negatives)::BIGINT AS negatives, sum(nans)::BIGINT AS nans,
         bool_or(nulls > 0 AND has = 0) AS unfillable
  FROM tr_class GROUP BY feature
),
te_stats AS (
  SELECT 'features_test' AS table_name, feature, true AS present, (count(*) - count(value))::BIGINT AS nulls,
         sum(CASE WHEN value < 0 THEN 1 ELSE 0 END)::BIGINT AS negatives,
         sum(CASE WHEN isnan(value) THEN 1 ELSE 0 END)::BIGINT AS nans,
         (count(*) > count(value) AND count(value) = 0) AS unfillable
  FROM te GROUP BY feature
),
names AS (SELECT feature FROM tr_stats UNION SELECT feature FROM te_stats)
SELECT * FROM tr_stats UNION ALL SELECT * FROM te_stats
UNION ALL
SELECT 'features_train', feature, false, 0, 0, 0, false FROM names WHERE feature NOT IN (SELECT feature FROM tr_stats)
UNION ALL
SELECT 'features_test', feature, false, 0, 0, 0, false FROM names WHERE feature NOT IN (SELECT feature FROM te_stats)
"""
