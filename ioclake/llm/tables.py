"""Intermediate tables and small driver-made tables shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.session import work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named corpus table of a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    Cuts the lineage: later jobs read the files, also after executors are lost.
    With ``by``, the rows of each value of that column have a folder of their own.
    """
    path = work_dir(df.sparkSession, name)
    if by:
        df.repartition(by).write.partitionBy(by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from rows held by the driver, as a constant of the plan."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))
