"""Classifier jobs over a tables folder: features, split, training, evaluation, scoring.

The training table is the newest run of the stored threat history; a missing
history is an error here (unlike the dashboard scans, which read it as empty).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.ml import evaluation, features, forest, store
from ioclake.plans import models as plans
from ioclake.session import read_table, work_dir
from ioclake.sources import store as stored


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "threat_history")


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.latest_snapshot(_history(spark, tables_dir))


def threat_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 41 model features of each latest stored row."""
    return features.threat_features(_latest(spark, tables_dir))


def severity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class label of each latest stored row."""
    return features.severity_labels(_latest(spark, tables_dir))


def training_gate(spark: SparkSession, tables_dir: str, min_records: int = features.MIN_TRAINING_ROWS) -> DataFrame:
    """Class distribution of the training rows and the train/skip decision."""
    return features.training_gate(features.labelled_rows(_latest(spark, tables_dir)), min_records)


def _split(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    return features.stratified_split(features.labelled_rows(_latest(spark, tables_dir)), seed)


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = features.SEED) -> DataFrame:
    """Exact 80/20 split of the latest rows, stratified by label."""
    return _split(spark, tables_dir, seed).select("source", "indicator_value", "label", "is_test")


def class_weights(spark: SparkSession, tables_dir: str, seed: int = features.SEED) -> DataFrame:
    """Inverse-frequency class weights of the training side."""
    return features.class_weights(_split(spark, tables_dir, seed).filter(~F.col("is_test")))


def _fitted(spark: SparkSession, tables_dir: str, seed: int):
    labelled = features.labelled_rows(_latest(spark, tables_dir))
    if not features.gate_passes(labelled):
        return None, None
    split = features.stratified_split(labelled, seed).cache()
    weights = features.class_weights(split.filter(~F.col("is_test")))
    return forest.test_predictions(split, weights, seed)


def train_forest(spark: SparkSession, tables_dir: str, seed: int = features.SEED) -> DataFrame:
    """Test-side predictions of the forest fitted on the training side."""
    model, tested = _fitted(spark, tables_dir, seed)
    if tested is None:
        return spark.createDataFrame([], "source string, indicator_value string, label int, prediction int")
    return tested


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the scored table's predictions."""
    scored = read_table(spark, tables_dir, "scored_threats")
    return evaluation.classification_report(spark, evaluation.scored_pairs(scored))


def cross_validation(spark: SparkSession, tables_dir: str, seed: int = features.SEED) -> DataFrame:
    """Five-fold stratified cross-validated accuracy over the latest rows."""
    labelled = features.labelled_rows(_latest(spark, tables_dir)).cache()
    split = features.stratified_split(labelled, seed)
    weights = features.class_weights(split.filter(~F.col("is_test"))).cache()
    return forest.cross_validation(spark, labelled, weights, seed)


def feature_importance(spark: SparkSession, tables_dir: str, seed: int = features.SEED) -> DataFrame:
    """The ten most important features of the fitted forest."""
    model, _ = _fitted(spark, tables_dir, seed)
    if model is None:
        return spark.createDataFrame([], forest.IMPORTANCE_SCHEMA)
    return forest.feature_importance(spark, model)


def training_run(spark: SparkSession, tables_dir: str, models_dir: str | None = None,
                 min_records: int = features.MIN_TRAINING_ROWS, seed: int = features.SEED) -> DataFrame:
    """Train, evaluate and save the classifier; return the test-side report."""
    models_dir = models_dir or work_dir(spark, "models")
    result = plans.training_run(spark, _history(spark, tables_dir), models_dir, min_records, seed)
    if result.report is None:
        return spark.createDataFrame([], evaluation.REPORT_SCHEMA)
    return result.report


def model_backtest(spark: SparkSession, tables_dir: str, seed: int = features.SEED) -> DataFrame:
    """Accuracy on the last fifth of the runs of a model fitted on the runs before, per run and for known indicators."""
    return plans.backtest(spark, _history(spark, tables_dir), seed=seed)


def model_store(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Train and save a model version; return the metrics table of all saved versions."""
    models_dir = models_dir or work_dir(spark, "models")
    plans.training_run(spark, _history(spark, tables_dir), models_dir)
    return store.metrics_table(spark, models_dir)


def trained_models_dir(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> str:
    """The given model folder; without one, a new folder with a model fitted on the tables now.

    Such a model isn't cross-validated: use ``training_run`` for its figures.
    """
    if models_dir is None:
        models_dir = work_dir(spark, "models")
        plans.training_run(spark, _history(spark, tables_dir), models_dir, folds=0)
    return models_dir


def score_threats(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Latest stored rows scored by the latest saved model."""
    models_dir = trained_models_dir(spark, tables_dir, models_dir)
    return plans.score_latest(spark, _history(spark, tables_dir), models_dir)


def scoring_run(spark: SparkSession, tables_dir: str, models_dir: str | None = None,
                scored_path: str | None = None) -> DataFrame:
    """Score the latest rows, replace the scored table and return it as written."""
    models_dir = trained_models_dir(spark, tables_dir, models_dir)
    scored_path = scored_path or work_dir(spark, "scored")
    return plans.scoring_run(spark, _history(spark, tables_dir), models_dir, scored_path).scored
