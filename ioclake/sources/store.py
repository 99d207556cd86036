"""Stored threat tables and the run ledger, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.functions.times import parse_iso_utc
from ioclake.session import folder_names, is_folder, path_exists


# Folder of a run-keyed table that holds its compacted states, one numbered folder each.
COMPACTED = "_compacted"


def history_folders(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """Where a run-keyed table keeps its compacted rows, if any, and where its further runs go.

    A compacted state counts once its rows are completely written.
    """
    states = os.path.join(path, COMPACTED)
    if is_folder(spark, path):
        for name in sorted(folder_names(spark, states), reverse=True):
            rows = os.path.join(states, name, "rows")
            if path_exists(spark, os.path.join(rows, "_SUCCESS")):
                return rows, os.path.join(states, name, "runs")
    return None, path


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Every stored threat row as written; a missing table reads as empty.

    Of a compacted table, runs written since replace their own compacted rows.
    """
    rows, runs = history_folders(spark, path)
    parts = [spark.read.schema(schemas.STORED).parquet(p) for p in (rows, runs) if p and path_exists(spark, p)]
    if not parts:
        return spark.createDataFrame([], schemas.STORED)
    if len(parts) == 1:
        return parts[0]
    compacted, further = parts
    kept = compacted.join(further.select("run_id").distinct(), "run_id", "left_anti")
    return kept.select(*schemas.STORED_COLUMNS).unionByName(further)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """The scored threat table as written."""
    return spark.read.schema(schemas.SCORED).parquet(path)


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows of the newest run only: run_id greatest in binary order.

    The newest run id is a scalar subquery, so over a table partitioned by
    run_id the scan reads only that run's partition.
    """
    newest = history.select(F.max("run_id")).scalar()
    return history.filter(F.col("run_id") == newest)


LEDGER_COLUMNS = [
    "ledger_seq", "status", "run_start", "run_end", "duration_seconds", "sources_run",
    "error_sources", "total_records", "critical_count", "high_count", "avg_score", "has_ml",
    "has_firewall",
]


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """Typed ledger rows: times parsed as UTC, run statistics lifted out of the summary."""
    return ledger.select(
        "ledger_seq",
        "status",
        parse_iso_utc(F.col("run_start")).alias("run_start"),
        parse_iso_utc(F.col("run_end")).alias("run_end"),
        "duration_seconds",
        "sources_run",
        F.transform("errors", lambda e: e.source).alias("error_sources"),
        F.col("stats.total_records").alias("total_records"),
        F.col("stats.critical_count").alias("critical_count"),
        F.col("stats.high_count").alias("high_count"),
        F.col("stats.avg_score").alias("avg_score"),
        F.col("ml").isNotNull().alias("has_ml"),
        F.col("firewall").isNotNull().alias("has_firewall"),
    )


# ------------------------------------------------------------ reference SQL
# The scans stated in SQL (DuckDB dialect), used by the tests as an
# independent statement of each result. Text times become naive UTC timestamps.


def iso_time_sql(col: str) -> str:
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
    return f"""(CASE WHEN regexp_full_match({col}, '{iso}')
      THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                                    THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ)) END)"""


STORED_SCAN_SQL = "SELECT * FROM threat_history"

LATEST_SNAPSHOT_SQL = """
SELECT * FROM threat_history WHERE run_id = (SELECT max(run_id) FROM threat_history)
"""

RUN_LEDGER_SCAN_SQL = f"""
SELECT ledger_seq, status, {iso_time_sql('run_start')} AS run_start,
       {iso_time_sql('run_end')} AS run_end, duration_seconds, sources_run,
       list_transform(errors, lambda e: e.source) AS error_sources,
       stats.total_records AS total_records, stats.critical_count AS critical_count,
       stats.high_count AS high_count, stats.avg_score AS avg_score,
       ml IS NOT NULL AS has_ml, firewall IS NOT NULL AS has_firewall
FROM run_ledger
"""

RECENT_RUNS_SQL = f"""
WITH last AS (
  SELECT ledger_seq, strftime({iso_time_sql('run_start')}, '%Y-%m-%d %H:%M') AS run_time,
         duration_seconds, status
  FROM run_ledger ORDER BY ledger_seq DESC LIMIT 10)
SELECT ledger_seq,
       CAST(row_number() OVER (ORDER BY run_time DESC NULLS LAST, ledger_seq DESC) AS INTEGER) AS line,
       run_time, duration_seconds, status
FROM last
"""
