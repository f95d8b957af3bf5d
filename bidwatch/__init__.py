"""bidwatch: behavioural features and bot scores for auction bidders, on Spark.

The library turns a raw bid log and bidder rosters into one feature row per
bidder, profiles those features, selects the most telling ones by chi-square
and scores bidders with four tuned classifiers. Every step is a Spark
DataFrame job: operators take and return DataFrames, and nothing gathers data
rows on the driver.

Packages:

* ``bidwatch.sources``   -- readers and writers for the bid log, rosters and
  feature tables, including missing-value handling and de-duplication.
* ``bidwatch.functions`` -- column expressions (entropy terms, flags, logs).
* ``bidwatch.operators`` -- generic DataFrame operators: activity counts,
  skew-safe gaps and medians, entropy, imputation, profiling, selection,
  evaluation and the classifiers.
* ``bidwatch.plans``     -- the bidder jobs built from those operators.
* ``bidwatch.streaming`` -- the same answers kept current over a bid stream.
"""

__version__ = "0.1.0"
