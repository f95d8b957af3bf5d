"""Standalone jobs: ``python -m bidwatch.jobs <job> --input DIR --output PATH``.

``--input`` is a folder holding the auction tables as ``<name>.parquet``;
outputs are parquet and replace earlier output at the same location.
Spark settings (master, memory, ``spark.checkpoint.dir``) come from the
usual ``spark-submit`` configuration.

Jobs:

* ``clean_log``      -- cleaned bid log to PATH/bid_log, rejects to PATH/rejects
* ``features``       -- labelled and unlabelled feature tables to PATH/train, PATH/test
* ``class_profile``  -- per-class log histograms of nine activity features
* ``correlation``    -- Pearson correlation of every feature pair
* ``bot_scores``     -- tune the four models, write PATH/<model> and PATH/report as CSV
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bidwatch.plans import features, models, rosters, snapshots
from bidwatch.session import apply_recommended_conf


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="bidwatch.jobs")
    parser.add_argument("job", choices=["clean_log", "features", "class_profile", "correlation", "bot_scores"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = apply_recommended_conf(SparkSession.builder.appName(f"bidwatch-{args.job}").getOrCreate())
    out = args.output.rstrip("/")
    if args.job == "clean_log":
        rosters.write_clean_log_job(spark, args.input, f"{out}/bid_log", f"{out}/rejects")
    elif args.job == "features":
        features.write_feature_tables(spark, args.input, f"{out}/train", f"{out}/test")
    elif args.job == "class_profile":
        snapshots.class_profile_job(spark, args.input).write.mode("overwrite").parquet(out)
    elif args.job == "correlation":
        snapshots.feature_correlation_job(spark, args.input).write.mode("overwrite").parquet(out)
    elif args.job == "bot_scores":
        models.write_bot_scores(models.prepare_job(spark, args.input), out)


if __name__ == "__main__":
    main()
