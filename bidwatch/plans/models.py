"""Model jobs: feature selection, cross-validated tuning and bot scores.

Every job starts from feature tables: labelled rows are filled with their class
mean, unlabelled rows with their table mean, and both are projected onto the 30
features with the best chi-square scores on the labelled rows. One search
(:mod:`bidwatch.operators.tuning`) tunes all four classifiers. Jobs that only
tune or fit read the labelled table alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidwatch.operators import activity, classifiers, evaluation, forest, knn, tuning
from bidwatch.plans import bids, features, snapshots, tables
from bidwatch.session import keep, lasting_path
from bidwatch.sources.csv_io import csv_scan_named, replace_csv
from bidwatch.sources.feature_tables import read_feature_table

KEY = "bidder_id"
LABEL = "outcome"
FOLDS = 4
KNN_FIXED_K = 50
ADA_FIXED_ROUNDS = 50
REPORT = "model string, params string, cv_auc double, training_auc double"


@dataclass(frozen=True)
class Tuned:
    """A classifier with the values to try: ``tried`` by parameter, the last one varying fastest."""

    estimator: Callable[..., Estimator]
    tried: dict[str, list]
    #: Parameters as reports name them.
    names: dict[str, str]

    def search(self, m: ModelInputs) -> tuning.Search:
        extra = {"keyCol": KEY} if self.estimator is classifiers.NearestNeighbours else {}
        estimator = self.estimator(features=m.features, labelCol=LABEL, **extra)
        grid = [dict(zip(map(estimator.getParam, self.tried), values, strict=True)) for values in product(*self.tried.values())]
        return tuning.grid_search(estimator, grid, m.train, KEY, LABEL, FOLDS)


#: Ties go to the earlier candidate.
MODELS = {
    "knn": Tuned(classifiers.NearestNeighbours, {"k": list(range(50, 70))}, {"k": "k"}),
    "logistic_regression": Tuned(classifiers.PenalisedLogistic, {}, {}),
    "ada_boost": Tuned(classifiers.BoostedStumps, {"rounds": list(range(20, 70, 5))}, {"rounds": "n_estimators"}),
    "random_forest": Tuned(
        classifiers.BotForest,
        {"depth": [4, 5, 6, 7], "perSplit": [3, 4, 5], "trees": list(range(150, 320, 10))},
        {"trees": "n_estimators", "depth": "max_depth", "perSplit": "max_features"},
    ),
}


@dataclass
class ModelInputs:
    train: DataFrame  # bidder_id, outcome, selected features (filled)
    test: DataFrame | None  # bidder_id, selected features (filled)
    features: list[str]


def prepare(train_raw: DataFrame, test_raw: DataFrame | None = None, k: int = snapshots.K_BEST) -> ModelInputs:
    """Check, fill and select; the results are checkpointed to cut lineage."""
    test = train_raw.drop(LABEL) if test_raw is None else test_raw
    snapshots.require_model_ready(train_raw, test)
    tr, te, chosen = snapshots.select_k_best(train_raw, test, k)
    tr = keep(tr)
    nulls = tr.select(*[F.sum(F.col(f"`{c}`").isNull().cast("int")).alias(c) for c in chosen]).first()
    still = [c for c in chosen if nulls[c]]
    if still:
        raise ValueError(f"selected features still NULL after filling: {still}")
    return ModelInputs(tr, None if test_raw is None else keep(te), chosen)


def prepare_job(spark: SparkSession, data_dir: str) -> ModelInputs:
    return prepare(tables.features_train(spark, data_dir), tables.features_test(spark, data_dir))


def labelled_job(spark: SparkSession, data_dir: str) -> ModelInputs:
    return prepare(tables.features_train(spark, data_dir))


def tuned_model(m: ModelInputs, name: str) -> tuple[Model, tuple]:
    """Tune a model and fit it to all labelled rows; also return its line of the report.

    The line has the model, its parameters, its mean AUC over the folds and its
    AUC on the rows that it was fitted to.
    """
    search = MODELS[name].search(m)
    candidate, cv_auc = search.best()
    model = search.refit()
    scored = model.transform(m.train).withColumn("_all", F.lit(0))
    training_auc = evaluation.grouped_auc(scored, ["_all"], "prediction", LABEL).first().auc
    chosen = {param.name: value for param, value in candidate.items()}
    params = ",".join(f"{shown}={chosen[param]}" for param, shown in MODELS[name].names.items())
    return model, (name, params, cv_auc, training_auc)


def write_scores(m: ModelInputs, model: Model, name: str, out: str | None = None) -> DataFrame:
    """Score every unlabelled bidder, write the predictions as CSV and return them as written.

    Replaces earlier predictions at ``out``; without one they last as long as the session.
    """
    spark = m.train.sparkSession
    out = out or lasting_path(spark, f"{name}-predictions")
    replace_csv(model.transform(m.test).select(KEY, "prediction"), out)
    return csv_scan_named(spark, out, StructType.fromDDL("bidder_id string, prediction double"))


def scores_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    m = prepare_job(spark, data_dir)
    search = MODELS[name].search(m)
    return write_scores(m, search.refit(), name)


def write_bot_scores(m: ModelInputs, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Tune and refit the four models; return predictions and report.

    Predictions are ``model, bidder_id, prediction`` and go to a CSV folder per
    model under ``out_dir``; the report is ``model, params, cv_auc, training_auc``.
    """
    scores, report = [], []
    for name in MODELS:
        model, line = tuned_model(m, name)
        written = write_scores(m, model, name, out_dir and f"{out_dir.rstrip('/')}/{name}")
        scores.append(written.select(F.lit(name).alias("model"), KEY, "prediction"))
        report.append(line)
    spark = m.train.sparkSession
    report = spark.createDataFrame(report, REPORT)
    if out_dir:
        replace_csv(report, f"{out_dir.rstrip('/')}/report")
    return forest.union_all(scores), report


# ------------------------------------------------------------------ kNN


def knn_probabilities_job(spark: SparkSession, data_dir: str, k: int = KNN_FIXED_K) -> DataFrame:
    m = prepare_job(spark, data_dir)
    model = classifiers.NearestNeighbours(features=m.features, labelCol=LABEL, keyCol=KEY, k=k).fit(m.train)
    return model.transform(m.test).select(KEY, "prediction")


def knn_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = MODELS["knn"].search(labelled_job(spark, data_dir)).named_table(k="k")
    return table.withColumn("k", F.col("k").cast("int"))


def knn_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores_job(spark, data_dir, "knn")


def approx_knn_scores_job(spark: SparkSession, data_dir: str, k: int = KNN_FIXED_K) -> DataFrame:
    """Bot share among approximate neighbours: only the training rows of the
    query's own and adjacent projection buckets are compared."""
    m = prepare_job(spark, data_dir)
    nn = knn.nearest_neighbours(m.train, m.test, m.features, KEY, k, carry=[LABEL], approximate=True)
    return knn.neighbour_scores(nn, [k], LABEL).select(F.col("q_key").alias(KEY), "prediction")


# ------------------------------------------------------------- logistic


def logistic_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = labelled_job(spark, data_dir)
    model = classifiers.PenalisedLogistic(features=m.features, labelCol=LABEL).fit(m.train)
    weights = [*model.getOrDefault(model.coefficients), model.getOrDefault(model.intercept)]
    return spark.createDataFrame(list(zip([*m.features, "intercept"], weights, strict=True)), "feature string, coefficient double")


def logistic_cv_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(fold, auc) of the logistic model fitted outside each fold."""
    return MODELS["logistic_regression"].search(labelled_job(spark, data_dir)).fold_aucs.select("fold", "auc")


def logistic_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores_job(spark, data_dir, "logistic_regression")


# ------------------------------------------------------------- boosting


def adaboost_fit_job(spark: SparkSession, data_dir: str, rounds: int = ADA_FIXED_ROUNDS) -> DataFrame:
    """The stumps of a fixed-length fit on every labelled row:
    (round, feature, threshold, left, right); a row goes left when its
    value is at most the threshold."""
    m = labelled_job(spark, data_dir)
    model = classifiers.BoostedStumps(features=m.features, labelCol=LABEL, rounds=rounds).fit(m.train)
    rows = [(i + 1, m.features[s.feature], s.threshold, s.left, s.right) for i, s in enumerate(model.fitted())]
    return spark.createDataFrame(rows, "round int, feature string, threshold double, left double, right double")


def adaboost_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = MODELS["ada_boost"].search(labelled_job(spark, data_dir)).named_table(rounds="rounds")
    return table.withColumn("rounds", F.col("rounds").cast("int"))


def adaboost_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores_job(spark, data_dir, "ada_boost")


# --------------------------------------------------------------- forest


def forest_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trees, depth, per_split, mean_auc, chosen) over the whole grid."""
    search = MODELS["random_forest"].search(labelled_job(spark, data_dir))
    table = search.named_table(trees="trees", depth="depth", perSplit="per_split")
    return table.withColumns({c: F.col(c).cast("int") for c in ("trees", "depth", "per_split")})


def forest_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores_job(spark, data_dir, "random_forest")


# --------------------------------------------------------------- all four


def bot_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_bot_scores(prepare_job(spark, data_dir))[0]


def training_auc_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tuned model's parameters, cross-validated AUC and AUC on its own rows."""
    m = labelled_job(spark, data_dir)
    return spark.createDataFrame([tuned_model(m, name)[1] for name in MODELS], REPORT)


def write_season_scores(
    log: DataFrame, train_roster: DataFrame, test_roster: DataFrame, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """From this season's log and rosters to a score for every unlabelled bidder.

    Writes both feature tables as CSV, then predictions and report as
    ``write_bot_scores`` does; all replace earlier output under ``out_dir``.
    """
    spark = log.sparkSession
    folder = out_dir.rstrip("/") if out_dir else lasting_path(spark, "season")
    values = activity.category_values(log, "merchandise")
    loaded = []
    for name, roster in (("train", train_roster), ("test", test_roster)):
        path = f"{folder}/features-{name}"
        replace_csv(features.bidder_features(log, roster, name == "train", values), path)
        loaded.append(read_feature_table(spark, path, "csv"))
    return write_bot_scores(prepare(*loaded), folder)


def season_bot_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rosters = tables.train_roster(spark, data_dir), tables.test_roster(spark, data_dir)
    return write_season_scores(bids._log(spark, data_dir), *rosters)[0]
