"""The severity classifier: a weighted random forest over the 41 features.

Features are plain column expressions, so scoring builds exactly those that the
forest was fitted on. All five classes have a probability, also those that no
training row has.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.functions.scores import (
    SEVERITIES, block_recommended, label_severity, predicted_score, round_half_even,
)
from ioclake.ml import features as feat
from ioclake.ml.trees import Forest, Settings, grow

NUM_TREES = 200


def fit(training: DataFrame, weights: DataFrame, seed: int = feat.SEED, num_trees: int = NUM_TREES) -> Forest:
    """Fit the forest on training rows, each counted by its class's weight.

    Every node tries 6 of the 41 features, and further ones while none of them
    varies among its rows; see ``Settings`` for depth and sizes of nodes.
    """
    by_class = {r["label"]: r["weight"] for r in weights.collect()}  # five rows
    each = np.array([by_class.get(label, 1.0) for label in range(len(SEVERITIES))])
    return grow(training, feat.MODEL_INPUTS, each, Settings(len(SEVERITIES), trees=num_trees, seed=seed))


def predict(model: Forest, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` (int label) and ``confidence`` (its probability, 3 places)."""
    found = rows.withColumn("found", model.predicted(F.array(*feat.MODEL_INPUTS)))
    return found.withColumn("prediction", F.col("found.class")).withColumn(
        "confidence", round_half_even(F.col("found.probability"), 3)
    ).drop("found", *feat.MODEL_INPUTS)


def test_predictions(split: DataFrame, weights: DataFrame, seed: int = feat.SEED,
                     num_trees: int = NUM_TREES) -> tuple[Forest, DataFrame]:
    """Fit on the training side; predict the test side."""
    model = fit(split.filter(~F.col("is_test")), weights, seed, num_trees)
    tested = predict(model, split.filter(F.col("is_test")))
    return model, tested.select("source", "indicator_value", "label", "prediction")


def accuracy(pairs: DataFrame) -> tuple[int, float]:
    row = pairs.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("hits")
    ).first()
    n = int(row["n"])
    return n, (row["hits"] / n if n else 0.0)


CV_SCHEMA = "fold int, n_test bigint, accuracy double, std double"


def cross_validation(spark: SparkSession, labelled: DataFrame, weights: DataFrame,
                     seed: int = feat.SEED, folds: int = feat.FOLDS,
                     num_trees: int = NUM_TREES) -> DataFrame:
    """Per-fold accuracy of forests fitted on the other folds, plus mean and population std.

    Each fold's fit is a run of Spark jobs; the fold loop itself only
    carries one (count, accuracy) pair per fold back.
    """
    with_folds = feat.assign_folds(labelled, seed, folds).cache()

    def run_fold(fold: int) -> tuple:
        model = fit(with_folds.filter(F.col("fold") != fold), weights, seed, num_trees)
        n, acc = accuracy(predict(model, with_folds.filter(F.col("fold") == fold)))
        return (fold, n, acc, None)

    try:
        # The folds' fits are independent Spark jobs; submitting them together
        # keeps every core busy while each fit's passes are small.
        with ThreadPoolExecutor(max_workers=folds) as pool:
            results = list(pool.map(run_fold, range(folds)))
    finally:
        with_folds.unpersist()
    accs = [r[2] for r in results]
    mean = sum(accs) / len(accs)
    std = math.sqrt(sum((a - mean) ** 2 for a in accs) / len(accs))
    results.append((None, sum(r[1] for r in results), mean, std))
    return spark.createDataFrame(results, CV_SCHEMA)


IMPORTANCE_SCHEMA = "rank int, feature string, importance double"


def feature_importance(spark: SparkSession, model: Forest, top: int = 10) -> DataFrame:
    """The ``top`` largest impurity importances (normalised to sum 1), ties by name."""
    values = model.importances(len(feat.FEATURE_NAMES)).tolist()
    pairs = sorted(zip(feat.FEATURE_NAMES, values), key=lambda p: (-p[1], p[0]))[:top]
    return spark.createDataFrame(
        [(i + 1, name, float(v)) for i, (name, v) in enumerate(pairs)], IMPORTANCE_SCHEMA
    )


def score_threats(model: Forest, rows: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Stored rows with predicted severity, numeric score, confidence and block flag.

    Columns named in ``also`` come first, unchanged.
    """
    kept = [*also, *schemas.UNIFIED_COLUMNS]
    scored = predict(model, rows.select(*kept, *feat.feature_columns(feat.MODEL_PREFIX)))
    predicted = label_severity(F.col("prediction"))
    return scored.select(
        *kept,
        predicted.alias("predicted_severity"),
        predicted_score(predicted).alias("predicted_score"),
        F.col("confidence"),
        block_recommended(predicted).alias("block_recommended"),
    )
