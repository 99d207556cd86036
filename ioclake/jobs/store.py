"""Storage jobs over a tables folder: snapshot, JSON copy, history, scored table, ledger, batch run.

The tables folder is read-only input, so each job writes below a fresh folder
in the session's shared checkpoint folder unless a target is given. Only the
run ledger, a small table, is copied there to be appended to.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.jobs.common import landed_as_of, run_id_for
from ioclake.jobs.feeds import dedup_indicators, unified_feeds
from ioclake.jobs.models import score_threats, trained_models_dir
from ioclake.operators import dedup, reports
from ioclake.operators.dedup import DEDUP_INDICATORS_SQL
from ioclake.operators.flatten import AS_OF_SQL
from ioclake.plans.batch import BatchPaths, batch_threat_run as run_batch, ledger_entry, stats_entry
from ioclake.plans.history import daily_runs
from ioclake.session import path_exists, read_table, stored, table_path, work_dir
from ioclake.sinks import tables
from ioclake.sinks.compaction import compact_history
from ioclake.sources import feeds, store
from ioclake.sources.feeds import ALL_FEEDS


def _run(spark: SparkSession, tables_dir: str, as_of=None, run_id: str | None = None):
    as_of = as_of or landed_as_of(spark, tables_dir)
    return as_of, run_id or run_id_for(as_of)


def snapshot_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     as_of=None, run_id: str | None = None) -> DataFrame:
    """Store the run's deduplicated threats as its run_id partition and read them back."""
    as_of, run_id = _run(spark, tables_dir, as_of, run_id)
    path = out_dir or work_dir(spark, "snapshots")
    return tables.snapshot_parquet(spark, dedup_indicators(spark, tables_dir, as_of=as_of), path, run_id)


def snapshot_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  as_of=None, run_id: str | None = None) -> DataFrame:
    """Write the run's snapshot as JSON lines and read it back."""
    as_of, run_id = _run(spark, tables_dir, as_of, run_id)
    path = out_dir or work_dir(spark, "snapshots-json")
    return tables.snapshot_json(spark, dedup_indicators(spark, tables_dir, as_of=as_of), path, run_id)


def history_append(spark: SparkSession, tables_dir: str, history_path: str | None = None,
                   as_of=None, run_id: str | None = None) -> DataFrame:
    """Add the run to the all-runs history and return the history after the run.

    Without a history to extend, only the run is written, and the folder's own
    history is read beside it.
    """
    as_of, run_id = _run(spark, tables_dir, as_of, run_id)
    rows = dedup_indicators(spark, tables_dir, as_of=as_of)
    if history_path:
        return tables.history_append(spark, rows, history_path, run_id)
    added = tables.snapshot_parquet(spark, rows, work_dir(spark, "history"), run_id)
    earlier = read_table(spark, tables_dir, "threat_history")
    return earlier.filter(~F.col("run_id").eqNullSafe(run_id)).unionByName(added)


def history_rebuild(spark: SparkSession, tables_dir: str, history_path: str | None = None,
                    run_time: str = "02:00") -> DataFrame:
    """Write the history anew from all landed responses, one run a day at ``run_time`` UTC; return its runs.

    Runs that the history already has are replaced. A feed that can't be read
    fails the rebuild, since its rows would be missing from every run.
    """
    landed = [feeds.read_feed(spark, tables_dir, name) for name in ALL_FEEDS]
    path = history_path or work_dir(spark, "rebuilt-history")
    runs = stored(daily_runs(spark, landed, run_time), "daily-runs")
    tables.write_runs(runs, path)
    return store.read_stored(spark, path).join(runs.select("run_id").distinct(), "run_id", "left_semi")


def history_compaction(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Merge the small files of a stored history and return its rows.

    Without a path, the folder's history is first written run by run to a folder of its own.
    """
    path = history_path or work_dir(spark, "compacted-history")
    if not history_path:
        tables.write_runs(store.read_stored(spark, table_path(tables_dir, "threat_history")), path)
    compact_history(spark, path)
    return store.read_stored(spark, path)


def scored_sink(spark: SparkSession, tables_dir: str, scored_path: str | None = None) -> DataFrame:
    """Replace the scored table with a fresh scoring of the latest stored run."""
    path = scored_path or work_dir(spark, "scored")
    return tables.replace_scored(spark, score_threats(spark, tables_dir), path)


def writable_ledger(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> str:
    """A copy of the folder's run ledger to append to."""
    ledger_path = ledger_path or work_dir(spark, "ledger")
    read_table(spark, tables_dir, "run_ledger").write.mode("overwrite").parquet(ledger_path)
    return ledger_path


def recent_ledger(ledger: DataFrame, n: int = 30) -> DataFrame:
    """The n entries with the largest ledger_seq, read as typed rows."""
    return store.ledger_rows(ledger.orderBy(F.desc("ledger_seq")).limit(n))


def run_ledger_append(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                      as_of=None, sources: list[str] | None = None, run_start: datetime | None = None,
                      run_end: datetime | None = None, status: str = "success") -> DataFrame:
    """Record a run's summary in the ledger; return the thirty most recent entries.

    ``run_start`` and ``run_end`` default to the time that the summary takes.
    """
    started = run_start or datetime.now(timezone.utc)
    as_of, _ = _run(spark, tables_dir, as_of)
    sources = sources or ALL_FEEDS
    unified, errors = unified_feeds(spark, tables_dir, sources, as_of)
    stats = stats_entry(reports.threat_stats(dedup.dedup_indicators(unified)).collect())
    path = ledger_path or writable_ledger(spark, tables_dir)
    entry = ledger_entry(status, started, run_end or datetime.now(timezone.utc), sources, errors, stats)
    return recent_ledger(tables.append_ledger(spark, path, entry))


def batch_threat_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     sources: list[str] | None = None, run_ml: bool = True,
                     update_firewall: bool = True, as_of=None, run_id: str | None = None,
                     models_dir: str | None = None) -> DataFrame:
    """Run the whole batch over the folder's feeds; return the run's stored snapshot.

    The run is scored with the given folder's model; without a folder, with one
    fitted on the stored history now.
    """
    as_of, run_id = _run(spark, tables_dir, as_of, run_id)
    root = out_dir or work_dir(spark, "batch")
    paths = BatchPaths(root, models=trained_models_dir(spark, tables_dir, models_dir) if run_ml else None)
    if not path_exists(spark, paths.ledger):
        writable_ledger(spark, tables_dir, paths.ledger)
    return run_batch(spark, tables_dir, paths, as_of, run_id, sources, run_ml, update_firewall)


# ------------------------------------------------------------ reference SQL
# What the storage jobs return for a run at the newest landing time, stated in
# SQL (DuckDB dialect) over the landed tables; used by the tests as an
# independent statement of each result.

RUN_ID_SQL = f"(SELECT strftime(as_of, '%Y%m%d_%H%M%S') FROM ({AS_OF_SQL}))"

SNAPSHOT_PARQUET_SQL = f"""
SELECT * EXCLUDE (ingest_seq, ingest_pos), {RUN_ID_SQL} AS run_id FROM ({DEDUP_INDICATORS_SQL})
"""

SNAPSHOT_JSON_SQL = SNAPSHOT_PARQUET_SQL

BATCH_THREAT_RUN_SQL = SNAPSHOT_PARQUET_SQL

HISTORY_APPEND_SQL = f"""
SELECT * FROM threat_history WHERE run_id <> {RUN_ID_SQL}
UNION ALL {SNAPSHOT_PARQUET_SQL}
"""
