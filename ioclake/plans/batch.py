"""The batch threat run: feeds to stored snapshot, statistics, scores, block lists and ledger.

The deduplicated rows are written once as the run's snapshot partition and
read back; every later step (JSON copy, history, statistics, scoring) reads
that written partition, so the lineage is cut at the one wide step and nothing
upstream is recomputed. A feed that fails to load is recorded and skipped; a
failure while normalising or storing fails the run and records no ledger row.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ioclake.jobs.feeds import unified_feeds
from ioclake.ml import store as model_store
from ioclake.ml.forest import score_threats
from ioclake.operators import dedup, reports
from ioclake.plans.blocklists import blocklist_run
from ioclake.sinks import tables
from ioclake.sources.feeds import ALL_FEEDS

log = logging.getLogger(__name__)


class BatchPaths:
    """Where a batch run keeps its tables, models, block lists and ledger."""

    def __init__(self, root: str, history: str | None = None, ledger: str | None = None,
                 models: str | None = None):
        self.root = root
        self.snapshots = os.path.join(root, "snapshots")
        self.snapshots_json = os.path.join(root, "snapshots_json")
        self.history = history or os.path.join(root, "history")
        self.scored = os.path.join(root, "scored")
        self.models = models or os.path.join(root, "models")
        self.blocklists = os.path.join(root, "blocklists")
        self.ledger = ledger or os.path.join(root, "ledger")


def _name_counts(stats: list, dimension: str) -> list[tuple]:
    return sorted((r["value"], r["count"]) for r in stats if r["dimension"] == dimension)


def stats_entry(stats_rows: list) -> dict | None:
    """The ledger's stats struct from threat_stats rows (a few dozen rows)."""
    total = [r for r in stats_rows if r["dimension"] == "total"]
    if not total:
        return None
    severities = dict(_name_counts(stats_rows, "severity"))
    return {
        "total_records": total[0]["count"],
        "by_source": _name_counts(stats_rows, "source"),
        "by_severity": _name_counts(stats_rows, "severity"),
        "by_indicator_type": _name_counts(stats_rows, "indicator_type"),
        "by_threat_type": _name_counts(stats_rows, "threat_type"),
        "critical_count": severities.get("critical", 0),
        "high_count": severities.get("high", 0),
        "avg_score": total[0]["avg_score"],
    }


def _iso(ts: datetime) -> str:
    return ts.astimezone(timezone.utc).isoformat()


def ledger_entry(status: str, started: datetime, ended: datetime, sources: list[str],
                 errors: dict[str, str], stats: dict | None, files: dict | None = None,
                 ml: dict | None = None, firewall: dict | None = None) -> dict:
    return {
        "status": status,
        "run_start": _iso(started),
        "run_end": _iso(ended),
        "duration_seconds": round((ended - started).total_seconds(), 3),
        "sources_run": list(sources),
        "errors": [(source, message) for source, message in errors.items()],
        "stats": stats,
        "files": files,
        "ml": ml,
        "firewall": firewall,
    }


def batch_threat_run(spark: SparkSession, tables_dir: str, paths: BatchPaths, as_of, run_id: str,
                     sources: list[str] | None = None, run_ml: bool = True,
                     update_firewall: bool = True) -> DataFrame:
    """Run one batch and return its stored snapshot rows (empty when the run had no rows)."""
    started = datetime.now(timezone.utc)
    sources = list(dict.fromkeys(sources if sources is not None else ALL_FEEDS))
    unified, errors = unified_feeds(spark, tables_dir, sources, as_of)
    for source, message in errors.items():
        log.warning("run %s: feed %s skipped: %s", run_id, source, message)
    once, removed = dedup.dedup_counted(unified)
    snapshot = tables.snapshot_parquet(spark, once, paths.snapshots, run_id)
    log.info("run %s: %s repeated rows removed", run_id, removed())
    stored = not snapshot.isEmpty()
    files = ml = firewall = None
    stats = None
    if stored:
        tables.snapshot_json(spark, snapshot, paths.snapshots_json, run_id)
        tables.history_append(spark, snapshot, paths.history, run_id)
        stats = stats_entry(reports.threat_stats(snapshot).collect())
        log.info("run %s: stored %s deduplicated rows", run_id, stats["total_records"] if stats else 0)
        files = {
            "total_saved": stats["total_records"] if stats else 0,
            "run_timestamp": run_id,
            "parquet_path": os.path.join(paths.snapshots, f"run_id={run_id}"),
            "json_path": tables.json_run_path(paths.snapshots_json, run_id),
        }
    if stored and run_ml and model_store.has_model(spark, paths.models):
        model = model_store.load_latest(spark, paths.models)
        scored = tables.replace_scored(spark, score_threats(model, snapshot), paths.scored)
        summary = reports.prediction_summary(scored).collect()
        overall = [r for r in summary if r["predicted_severity"] is None]
        if overall:
            ml = {
                "total": overall[0]["count"],
                "by_predicted_severity": sorted(
                    (r["predicted_severity"], r["count"]) for r in summary
                    if r["predicted_severity"] is not None
                ),
                "to_block": overall[0]["to_block"],
                "avg_confidence": overall[0]["avg_confidence"],
            }
        if update_firewall:
            report = blocklist_run(spark, scored, paths.blocklists, as_of).first()
            firewall = {
                "status": report["status"], "total_blocked": report["total_blocked"],
                "ips_blocked": report["ips_blocked"], "domains_blocked": report["domains_blocked"],
            }
    if ml:
        log.info("run %s: scored %s rows, %s to block", run_id, ml["total"], ml["to_block"])
    if firewall:
        log.info("run %s: block lists %s", run_id, firewall["status"])
    ended = datetime.now(timezone.utc)
    tables.append_ledger(
        spark, paths.ledger,
        ledger_entry("success", started, ended, sources, errors, stats, files, ml, firewall),
    )
    return snapshot
