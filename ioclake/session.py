"""Session helpers: reading named tables, and the shared folder jobs write to.

Jobs never pick a machine-local folder on a cluster. Everything they write
(checkpoints, snapshots, models, block lists) goes below the folder the cluster
names in ``spark.checkpoint.dir``; only a local session without that setting,
as in tests, gets a fresh folder made and registered for it. A cluster session
without it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ioclake import schemas

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made only when none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
                "jobs write checkpoints and outputs there"
            )
        # A local session without a checkpoint folder (tests, a laptop): make one.
        root = tempfile.mkdtemp(prefix="ioclake-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder, unique to one job run."""
    return os.path.join(checkpoint_root(spark), "ioclake-work", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written below the shared checkpoint folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that Spark resolves a path with, and the path on it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder."""
    fs, located = _located(spark, path)
    return bool(fs.exists(located) and fs.getFileStatus(located).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, located = _located(spark, path)
    return bool(fs.exists(located))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none where it is missing."""
    fs, located = _located(spark, path)
    found = fs.listStatus(located) if fs.exists(located) else []
    return [status.getPath().getName() for status in found if status.isDirectory()]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a path; 0 where it is missing."""
    fs, located = _located(spark, path)
    return fs.getContentSummary(located).getLength() if fs.exists(located) else 0
