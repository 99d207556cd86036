"""Training and scoring runs of the severity classifier.

Training reads the latest stored run, gates on its size, splits it exactly by
class, fits a weighted forest on the training side, evaluates it on the test
side and by cross-validation, and saves it with its metrics. Scoring loads the
latest saved model, scores the latest stored run and replaces the scored table.

Accuracy figures are inflated: the severity score is itself a feature and the
severity label mostly derives from it.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.ml import evaluation, features, forest, store
from ioclake.operators import reports
from ioclake.sinks import tables
from ioclake.sources import store as stored

log = logging.getLogger(__name__)


@dataclass
class TrainingResult:
    report: DataFrame | None
    version: str | None
    gate: DataFrame
    cross_validation: DataFrame | None = None
    importances: DataFrame | None = None


def training_run(spark: SparkSession, history: DataFrame, models_dir: str,
                 min_records: int = features.MIN_TRAINING_ROWS, seed: int = features.SEED,
                 num_trees: int = forest.NUM_TREES, folds: int = features.FOLDS) -> TrainingResult:
    """Train on the latest stored run and save the model; below ``min_records`` nothing is saved.

    With 0 ``folds`` the model isn't cross-validated.
    """
    latest = stored.latest_snapshot(history)
    labelled = features.labelled_rows(latest).cache()
    gate = features.training_gate(labelled, min_records)
    if not features.gate_passes(labelled, min_records):
        labelled.unpersist()
        log.warning("training skipped: fewer than %s labelled rows", min_records)
        return TrainingResult(None, None, gate)
    split = features.stratified_split(labelled, seed).cache()
    training = split.filter("NOT is_test")
    weights = features.class_weights(training).cache()
    # The model fit and the cross-validation fits are independent jobs: run them together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted = pool.submit(forest.test_predictions, split, weights, seed, num_trees)
        validated = pool.submit(forest.cross_validation, spark, labelled, weights, seed, folds, num_trees) if folds else None
        model, tested = fitted.result()
        cv = validated.result() if validated else None
    report = evaluation.classification_report(spark, tested)
    importances = forest.feature_importance(spark, model)
    report_rows = [tuple(r) for r in report.collect()]
    cv_mean, cv_std = cv.filter("fold IS NULL").select("accuracy", "std").first() if cv else (None, None)
    n_test = split.filter("is_test").count()
    version = store.save_model(
        spark, model, models_dir,
        n_train=split.count() - n_test,
        n_test=n_test,
        accuracy=next(r[1] for r in report_rows if r[0] == "accuracy"),
        cv_mean=cv_mean,
        cv_std=cv_std,
        top_features=[(r["feature"], r["importance"]) for r in importances.collect()],
        report=report_rows,
    )
    for frame in (labelled, split, weights):
        frame.unpersist()
    log.info("model %s saved: test accuracy %.4f, cross-validated %s +- %s (%s)", version,
             next(r[1] for r in report_rows if r[0] == "accuracy"), cv_mean, cv_std, store.ACCURACY_CAVEAT)
    return TrainingResult(report, version, gate, cv, importances)


BACKTEST_SCHEMA = "run_id string, known boolean, count bigint, accuracy double, baseline double"


def backtest(spark: SparkSession, history: DataFrame, test_share: float = 0.2, seed: int = features.SEED,
             num_trees: int = forest.NUM_TREES) -> DataFrame:
    """How a model fitted on earlier runs does on each later one, for known and for new indicators apart.

    The last ``test_share`` of the runs, rounded up, are tested. An indicator is
    known if its feed reported it in an earlier run. ``baseline`` is the share
    that the most frequent earlier class gets right. With fewer than 50 earlier
    rows there is no result.
    """
    runs = history.select("run_id").distinct()
    tested = math.ceil(round(test_share * runs.count(), 9))
    first = runs.orderBy(F.desc("run_id")).limit(tested).agg(F.min("run_id")).first()[0]
    rows = features.labelled_rows(history, also=("run_id",))
    earlier, later = rows.where(F.col("run_id") < first), rows.where(F.col("run_id") >= first)
    if not features.gate_passes(earlier):
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    weights = features.class_weights(earlier).cache()
    usual = weights.orderBy(F.desc("count"), "label").first()["label"]
    model = forest.fit(earlier, weights, seed, num_trees)
    seen = earlier.select(F.col("source").alias("seen_source"), F.col("indicator_value").alias("seen_value")).distinct()
    same = F.col("source").eqNullSafe(F.col("seen_source")) & F.col("indicator_value").eqNullSafe(F.col("seen_value"))
    marked = forest.predict(model, later).join(seen.withColumn("known", F.lit(True)), same, "left")
    share = lambda right: F.avg(right.cast("double"))
    return marked.groupBy("run_id", F.coalesce("known", F.lit(False)).alias("known")).agg(
        F.count(F.lit(1)).alias("count"), share(F.col("label") == F.col("prediction")).alias("accuracy"),
        share(F.col("label") == usual).alias("baseline"),
    )


def score_latest(spark: SparkSession, history: DataFrame, models_dir: str) -> DataFrame:
    """Score the latest stored run with the latest saved model (fails when there is none)."""
    model = store.load_latest(spark, models_dir)
    return forest.score_threats(model, stored.latest_snapshot(history))


@dataclass
class ScoringResult:
    scored: DataFrame
    summary: DataFrame


def scoring_run(spark: SparkSession, history: DataFrame, models_dir: str, scored_path: str) -> ScoringResult:
    """Score the latest run, replace the scored table and write a summary of the predictions beside it.

    Loading the model comes first, so without a model the scored table is
    left as it was.
    """
    scored = score_latest(spark, history, models_dir)
    written = tables.replace_scored(spark, scored, scored_path)
    summary_path = f"{scored_path}-summary"
    summary = reports.prediction_summary(written)
    summary.coalesce(1).write.mode("overwrite").parquet(summary_path)
    return ScoringResult(written, spark.read.schema(summary.schema).parquet(summary_path))
