"""Queries over bidder feature tables: filling, profiling, selection, folds.

``features_train`` is labelled (``outcome``), ``features_test`` is not; both
hold one row per bidder. Unless a function says otherwise, labelled rows are
filled with their class mean and unlabelled rows with their table mean, as
the scoring job does before fitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwatch.functions.columns import quoted
from bidwatch.operators import evaluation, imputation, profiling, selection
from bidwatch.plans import tables
from bidwatch.sources.feature_tables import feature_columns

KEY = "bidder_id"
LABEL = "outcome"
K_BEST = 30
FOLDS = 4
STD_COLUMNS = ["std_resp_time_diff", "std_time_diff_consecutive", "std_bids", "std_bids_price_by_time"]
PROFILED = [
    "no_of_bids",
    "no_of_country_visited",
    "no_of_device",
    "no_of_ip",
    "no_of_url",
    "no_of_auction_participated",
    "no_of_auction_won",
    "ip_entropy",
    "url_entropy",
]


def _present(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [c for c in columns if c in df.columns]


# ------------------------------------------------------------- filling


def filled_train(train: DataFrame) -> DataFrame:
    """Every feature filled with the mean of the row's class."""
    return imputation.fill_group_mean(train, feature_columns(train), LABEL)


def filled_test(test: DataFrame) -> DataFrame:
    """Every feature filled with the mean of its own table."""
    return imputation.fill_global_mean(test, feature_columns(test))


def impute_class_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.features_train(spark, data_dir)
    cols = _present(t, STD_COLUMNS)
    return imputation.fill_group_mean(t.select(KEY, LABEL, *cols), cols, LABEL)


def impute_test_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.features_test(spark, data_dir)
    cols = _present(t, STD_COLUMNS)
    return imputation.fill_global_mean(t.select(KEY, *cols), cols)


def impute_class_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.features_train(spark, data_dir)
    cols = _present(t, STD_COLUMNS)
    return imputation.fill_group_median(t.select(KEY, LABEL, *cols), cols, LABEL)


def impute_test_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.features_test(spark, data_dir)
    cols = _present(t, STD_COLUMNS)
    return imputation.fill_global_median(t.select(KEY, *cols), cols)


# ----------------------------------------------------------- profiling


def class_means(train: DataFrame) -> DataFrame:
    """(outcome, feature, rows, filled, mean) for every class and feature."""
    feats = feature_columns(train)
    per_class = train.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(quoted(c))).alias(f"_f{i}") for i, c in enumerate(feats)],
        *[F.avg(F.col(quoted(c))).alias(f"_m{i}") for i, c in enumerate(feats)],
    )
    stack = ", ".join(f"'{c}', _f{i}, _m{i}" for i, c in enumerate(feats))
    return per_class.selectExpr(
        LABEL, "_rows", f"stack({len(feats)}, {stack}) as (feature, filled, mean)"
    ).select(LABEL, "feature", F.col("_rows").cast("bigint").alias("rows"),
             F.col("filled").cast("bigint"), F.col("mean").cast("double"))


def class_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_means(tables.features_train(spark, data_dir))


def class_profile(train: DataFrame, features: Sequence[str] = PROFILED, bins: int = 50) -> DataFrame:
    """Per class and feature, the 50-bin histogram of ln(x) for x >= 1."""
    feats = _present(train, features)
    stack = ", ".join(f"'{c}', cast({quoted(c)} as double)" for c in feats)
    long = train.selectExpr(LABEL, f"stack({len(feats)}, {stack}) as (feature, x)")
    return profiling.log_histogram(long, "x", [LABEL, "feature"], bins).select(
        LABEL, "feature", "bin", "lo", "hi", "n"
    )


def class_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_profile(tables.features_train(spark, data_dir))


def feature_correlation(train: DataFrame) -> DataFrame:
    return profiling.correlation_table(train, feature_columns(train))


def feature_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_correlation(tables.features_train(spark, data_dir))


# -------------------------------------------------------------- checks


def feature_table_checks(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per table and feature: present, NULLs, negatives, NaNs, unfillable."""
    names = list(dict.fromkeys(feature_columns(train) + feature_columns(test)))
    parts = []
    for table_name, df, labelled in (("features_train", train, True), ("features_test", test, False)):
        cols = [c for c in names if c in df.columns]
        if cols:
            grouped = df.groupBy(LABEL) if labelled else df.groupBy()
            stats = grouped.agg(
                *[F.count(F.lit(1)).alias("_rows")],
                *[F.sum(F.when(F.col(quoted(c)).isNull(), 1).otherwise(0)).alias(f"_null{i}") for i, c in enumerate(cols)],
                *[F.sum(F.when(F.col(quoted(c)) < 0, 1).otherwise(0)).alias(f"_neg{i}") for i, c in enumerate(cols)],
                *[F.sum(F.when(F.isnan(F.col(quoted(c))), 1).otherwise(0)).alias(f"_nan{i}") for i, c in enumerate(cols)],
                *[F.count(F.col(quoted(c))).alias(f"_has{i}") for i, c in enumerate(cols)],
            )
            stack = ", ".join(f"'{c}', _null{i}, _neg{i}, _nan{i}, _has{i}" for i, c in enumerate(cols))
            long = stats.selectExpr(f"stack({len(cols)}, {stack}) as (feature, nulls, negatives, nans, has)")
            parts.append(
                long.groupBy("feature").agg(
                    F.sum("nulls").cast("bigint").alias("nulls"),
                    F.sum("negatives").cast("bigint").alias("negatives"),
                    F.sum("nans").cast("bigint").alias("nans"),
                    F.max(F.when((F.col("nulls") > 0) & (F.col("has") == 0), 1).otherwise(0)).alias("_unf"),
                ).select(
                    F.lit(table_name).alias("table_name"), "feature", F.lit(True).alias("present"),
                    "nulls", "negatives", "nans", (F.col("_unf") == 1).alias("unfillable"),
                )
            )
        missing = [c for c in names if c not in df.columns]
        if missing:
            arr = F.array(*[F.lit(c) for c in missing])
            parts.append(
                df.limit(1).groupBy().agg(F.lit(1).alias("_x")).select(
                    F.lit(table_name).alias("table_name"), F.explode(arr).alias("feature"),
                    F.lit(False).alias("present"), F.lit(0).cast("bigint").alias("nulls"),
                    F.lit(0).cast("bigint").alias("negatives"), F.lit(0).cast("bigint").alias("nans"),
                    F.lit(False).alias("unfillable"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def feature_table_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table_checks(tables.features_train(spark, data_dir), tables.features_test(spark, data_dir))


def require_model_ready(train: DataFrame, test: DataFrame, features: Sequence[str] | None = None) -> None:
    """Fail, naming each column, when a feature has negatives, NaNs or NULLs
    that filling cannot replace, or is absent from one of the tables."""
    checks = feature_table_checks(train, test)
    if features is not None:
        checks = checks.where(F.col("feature").isin(list(features)))
    bad = checks.where(
        (F.col("negatives") > 0) | (F.col("nans") > 0) | F.col("unfillable") | ~F.col("present")
    ).collect()
    if bad:
        detail = ", ".join(
            f"{r.table_name}.{r.feature} (negatives={r.negatives}, nans={r.nans}, "
            f"unfillable={r.unfillable}, present={r.present})"
            for r in bad
        )
        raise ValueError(f"feature tables are not ready for model fitting: {detail}")


# ------------------------------------------------------------ selection


def chi2_scores(train: DataFrame) -> DataFrame:
    return selection.chi2_scores(filled_train(train), feature_columns(train), LABEL)


def chi2_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chi2_scores(tables.features_train(spark, data_dir))


def top_k_features_job(spark: SparkSession, data_dir: str, k: int = K_BEST) -> DataFrame:
    return selection.top_k(chi2_scores(tables.features_train(spark, data_dir)), k).select("feature", "score", "rank")


def dropped_features_job(spark: SparkSession, data_dir: str, k: int = K_BEST) -> DataFrame:
    ranked = selection.rank_features(chi2_scores(tables.features_train(spark, data_dir)))
    return ranked.where(F.col("rank") > k).select("feature", "score")


def feature_selection_report_job(spark: SparkSession, data_dir: str, k: int = K_BEST) -> DataFrame:
    ranked = selection.rank_features(chi2_scores(tables.features_train(spark, data_dir)))
    return ranked.select("feature", "position", "score", "rank", (F.col("rank") <= k).alias("kept"))


def select_k_best(train: DataFrame, test: DataFrame, k: int = K_BEST) -> tuple[DataFrame, DataFrame, list[str]]:
    """Filled train and test projected onto the k best features (chosen on train)."""
    chosen = selection.selected_features(chi2_scores(train), k)
    cols = [quoted(c) for c in chosen]
    return (
        filled_train(train).select(KEY, LABEL, *cols),
        filled_test(test).select(KEY, *cols),
        chosen,
    )


def select_k_best_job(spark: SparkSession, data_dir: str, k: int = K_BEST) -> DataFrame:
    tr, te, chosen = select_k_best(tables.features_train(spark, data_dir), tables.features_test(spark, data_dir), k)
    stack = ", ".join(f"'{c}', cast({quoted(c)} as double)" for c in chosen)
    expr = f"stack({len(chosen)}, {stack}) as (feature, value)"
    a = tr.selectExpr("'train' as split", KEY, f"cast({LABEL} as double) as {LABEL}", expr)
    b = te.selectExpr("'test' as split", KEY, f"cast(NULL as double) as {LABEL}", expr)
    return a.unionByName(b)


def feature_auc(train: DataFrame) -> DataFrame:
    """(feature, auc): each filled feature alone as a bot score."""
    filled = filled_train(train)
    feats = feature_columns(train)
    stack = ", ".join(f"'{c}', cast({quoted(c)} as double)" for c in feats)
    long = filled.selectExpr(LABEL, f"stack({len(feats)}, {stack}) as (feature, value)")
    return evaluation.grouped_auc(long, ["feature"], "value", LABEL)


def feature_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_auc(tables.features_train(spark, data_dir))


def stratified_folds_job(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    t = tables.features_train(spark, data_dir)
    return selection.stratified_folds(t.select(KEY, LABEL), KEY, LABEL, k).select(KEY, LABEL, "fold")
