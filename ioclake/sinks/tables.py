"""Writing runs: the run-keyed snapshot, its JSON copy, the history, the scored table, the ledger.

Every write is idempotent per run: tables are partitioned by ``run_id`` and
written with dynamic partition overwrite, so retrying a run replaces exactly
its own partition and leaves every other run untouched.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.session import path_exists
from ioclake.sources import store

log = logging.getLogger(__name__)

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stored_rows(rows: DataFrame, run_id: str) -> DataFrame:
    """The 13 unified columns plus run_id."""
    return rows.select(*schemas.UNIFIED_COLUMNS, F.lit(run_id).alias("run_id"))


def write_run_partition(rows: DataFrame, path: str, run_id: str) -> None:
    """Write one run as the ``run_id`` partition of a table, replacing only that partition."""
    (
        stored_rows(rows, run_id)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(store.history_folders(rows.sparkSession, path)[1])
    )


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """One run's partition of a run-keyed table (partition pruning reads only it)."""
    return store.read_stored(spark, path).filter(F.col("run_id") == run_id)


def snapshot_parquet(spark: SparkSession, rows: DataFrame, path: str, run_id: str) -> DataFrame:
    """Store a run's rows as its partition and read them back; empty input writes no partition."""
    write_run_partition(rows, path, run_id)
    return read_run(spark, path, run_id)


def json_run_path(root: str, run_id: str) -> str:
    return os.path.join(root, f"run={run_id}")


def snapshot_json(spark: SparkSession, rows: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write a run as JSON lines under its own folder, nulls written as null; read it back.

    Every line keeps all 14 keys, ``run_id`` included; the folder ``run=<id>``
    is replaced on a rewrite of the same run.
    """
    (
        stored_rows(rows, run_id)
        .withColumn("run", F.col("run_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .partitionBy("run")
        .json(root)
    )
    if not path_exists(spark, json_run_path(root, run_id)):
        return spark.createDataFrame([], schemas.STORED)
    return (
        spark.read.schema(schemas.STORED)
        .option("timestampFormat", JSON_TIME_FORMAT)
        .json(json_run_path(root, run_id))
    )


def history_append(spark: SparkSession, rows: DataFrame, history_path: str, run_id: str) -> DataFrame:
    """Add a run to the all-runs history (replacing the run's own rows on retry); read it all back."""
    write_run_partition(rows, history_path, run_id)
    return store.read_stored(spark, history_path)


def write_runs(history: DataFrame, history_path: str) -> None:
    """Write many runs at once, each as its own partition, replacing exactly those runs.

    The ``rebalance`` hint shuffles on run_id and lets adaptive execution split
    an oversized run over several tasks and pack small runs together, so each
    run is written as few files without one task writing a huge run alone.
    """
    (
        history.select(*schemas.STORED_COLUMNS)
        .hint("rebalance", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(store.history_folders(history.sparkSession, history_path)[1])
    )


def replace_scored(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Replace the whole scored table and read it back."""
    scored.select(*schemas.SCORED_COLUMNS).write.mode("overwrite").parquet(path)
    return store.read_scored(spark, path)


def _readable_ledger(spark: SparkSession, path: str) -> tuple[str, DataFrame | None]:
    """The folder that holds the ledger, and its rows unless it is yet to be written.

    A ledger that cannot be read stays as it is; the next one goes beside it, to
    the folder ``<path>-2`` and so on.
    """
    folder, number = path, 1
    while path_exists(spark, folder):
        try:
            ledger = spark.read.schema(schemas.RUN_LEDGER).parquet(folder)
            ledger.agg(F.max("ledger_seq")).first()
            return folder, ledger
        except Exception as error:
            log.warning("run ledger %s cannot be read and is left aside: %s", folder, error)
            number += 1
            folder = f"{path}-{number}"
    return folder, None


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table; a missing or unreadable ledger reads as empty."""
    _, ledger = _readable_ledger(spark, path)
    return spark.createDataFrame([], schemas.RUN_LEDGER) if ledger is None else ledger


def append_ledger(spark: SparkSession, path: str, entry: dict) -> DataFrame:
    """Append one run summary with the next ledger_seq; return the ledger as written."""
    folder, ledger = _readable_ledger(spark, path)
    last = ledger.agg(F.max("ledger_seq")).first()[0] if ledger is not None else None
    entry = dict(entry, ledger_seq=(last or 0) + 1)
    row = tuple(entry.get(name) for name in schemas.RUN_LEDGER.fieldNames())
    spark.createDataFrame([row], schemas.RUN_LEDGER).write.mode("append").parquet(folder)
    return spark.read.schema(schemas.RUN_LEDGER).parquet(folder)
