"""Saving and loading the classifier: a versioned copy, a latest copy and a metrics table.

Models and metrics live below one models folder on the shared file system:
``versions/<version>``, ``latest`` and ``metrics`` (parquet, one row per save).
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.ml.trees import Forest
from ioclake.session import path_exists

METRICS_SCHEMA = (
    "version string, n_train bigint, n_test bigint, accuracy double, cv_mean double, "
    "cv_std double, top_features array<struct<feature:string,importance:double>>, "
    "report array<struct<class:string,precision:double,recall:double,f1:double,support:bigint>>, "
    "caveat string"
)

# Stored with every evaluation: the accuracy figures are not a fair estimate.
ACCURACY_CAVEAT = (
    "accuracy is inflated: severity_score is a model feature and the severity label "
    "mostly derives from it"
)


class ModelMissing(FileNotFoundError):
    """No saved model exists where one was expected."""


def new_version() -> str:
    """A version name that sorts in save-time order."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S_%f")


def save_model(spark: SparkSession, model: Forest, models_dir: str, *, n_train: int,
               n_test: int, accuracy: float, cv_mean: float | None, cv_std: float | None,
               top_features: list[tuple[str, float]], report: list[tuple]) -> str:
    """Save the model as a new version and as latest, and append its metrics row."""
    version = new_version()
    targets = [os.path.join(models_dir, "versions", version), os.path.join(models_dir, "latest")]
    # The two copies are independent writes; run them together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda path: model.save(spark, path), targets))
    row = (version, n_train, n_test, accuracy, cv_mean, cv_std, top_features, report, ACCURACY_CAVEAT)
    spark.createDataFrame([row], METRICS_SCHEMA).write.mode("append").parquet(
        os.path.join(models_dir, "metrics")
    )
    return version


def load_latest(spark: SparkSession, models_dir: str) -> Forest:
    """The latest saved model; raise ModelMissing when none exists."""
    path = os.path.join(models_dir, "latest")
    if not path_exists(spark, path):
        raise ModelMissing(f"no saved model in {models_dir}")
    return Forest.load(spark, path)


def has_model(spark: SparkSession, models_dir: str) -> bool:
    return path_exists(spark, os.path.join(models_dir, "latest"))


def metrics_table(spark: SparkSession, models_dir: str) -> DataFrame:
    """One row per saved version; ``is_latest`` marks the newest."""
    metrics = spark.read.schema(METRICS_SCHEMA).parquet(os.path.join(models_dir, "metrics"))
    newest = metrics.select(F.max("version")).scalar()
    return metrics.select(
        "version", (F.col("version") == newest).alias("is_latest"), "n_train", "n_test",
        "accuracy", "cv_mean", "cv_std",
    )
