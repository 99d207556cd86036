"""Run-keyed writes: rewrites replace only their own run, nulls survive JSON, ledgers append."""

from __future__ import annotations

import json
import os
from datetime import datetime

from ioclake import schemas
from ioclake.plans.batch import BatchPaths, batch_threat_run
from ioclake.sinks import tables
from ioclake.sources.store import read_stored


def unified(spark, values):
    return spark.createDataFrame(
        [(f"r{v}", "otx", "domain", v, "apt", "medium", 5.0, "", "", "d", None, None,
          datetime(2031, 6, 1), 1, i) for i, v in enumerate(values)],
        schemas.BATCH_UNIFIED,
    )


def test_snapshot_rewrite_replaces_only_its_run(spark, scratch):
    path = os.path.join(scratch, "snap")
    tables.snapshot_parquet(spark, unified(spark, ["a", "b"]), path, "20310101_000000")
    tables.snapshot_parquet(spark, unified(spark, ["c"]), path, "20310102_000000")
    again = tables.snapshot_parquet(spark, unified(spark, ["a", "b", "x"]), path, "20310101_000000")
    assert sorted(r.indicator_value for r in again.collect()) == ["a", "b", "x"]
    assert read_stored(spark, path).count() == 4
    assert tables.snapshot_parquet(spark, unified(spark, []), path, "20310103_000000").count() == 0
    assert read_stored(spark, path).count() == 4


def test_history_retry_does_not_duplicate(spark, scratch):
    path = os.path.join(scratch, "history")
    tables.write_runs(tables.stored_rows(unified(spark, ["old"]), "20300101_000000"), path)
    tables.history_append(spark, unified(spark, ["a", "old"]), path, "20310101_000000")
    after = tables.history_append(spark, unified(spark, ["a", "old"]), path, "20310101_000000")
    assert sorted(r.indicator_value for r in after.collect()) == ["a", "old", "old"]


def test_json_snapshot_writes_nulls(spark, scratch):
    root = os.path.join(scratch, "json")
    back = tables.snapshot_json(spark, unified(spark, ["a"]), root, "20310101_000000")
    assert back.first().first_seen is None and back.first().run_id == "20310101_000000"
    folder = tables.json_run_path(root, "20310101_000000")
    line = next(open(os.path.join(folder, f)).readline() for f in os.listdir(folder) if f.endswith(".json"))
    doc = json.loads(line)
    assert len(doc) == 14 and doc["first_seen"] is None and doc["pipeline_timestamp"].endswith("Z")


def test_ledger_appends_and_unreadable_starts_empty(spark, scratch):
    path = os.path.join(scratch, "ledger")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as broken:
        broken.write("not parquet")
    ledger_path = os.path.join(scratch, "ledger2")
    first = tables.append_ledger(spark, ledger_path, {"status": "success", "errors": [], "sources_run": []})
    second = tables.append_ledger(spark, ledger_path, {"status": "failed", "errors": [], "sources_run": []})
    assert first.count() == 1 and sorted(r.ledger_seq for r in second.collect()) == [1, 2]
    assert tables.read_ledger(spark, path).count() == 0
    tables.append_ledger(spark, path, {"status": "success", "errors": [], "sources_run": []})
    again = tables.append_ledger(spark, path, {"status": "failed", "errors": [], "sources_run": []})
    assert sorted(r.ledger_seq for r in again.collect()) == [1, 2]
    assert tables.read_ledger(spark, path).count() == 2 and os.listdir(path) == ["part-0.parquet"]


def test_failed_feed_is_recorded_and_run_succeeds(spark, sf001, scratch):
    paths = BatchPaths(os.path.join(scratch, "batch"))
    rows = batch_threat_run(spark, sf001, paths, "2031-06-01T00:00:00Z", "20310601_000000",
                            sources=["abuseipdb", "nvd", "nosuchfeed"])
    assert {r.source for r in rows.collect()} == {"abuseipdb", "nvd"}
    missing = os.path.join(scratch, "nofeeds")
    os.makedirs(missing)
    empty = batch_threat_run(spark, missing, BatchPaths(os.path.join(scratch, "b2")),
                             "2031-06-01T00:00:00Z", "20310601_000000")
    assert empty.count() == 0
    ledger = tables.read_ledger(spark, os.path.join(scratch, "b2", "ledger")).first()
    assert ledger.status == "success" and len(ledger.errors) == 4 and ledger.stats is None


def scored_rows(spark, values):
    return spark.createDataFrame(
        [(f"r{v}", "otx", "domain", v, "apt", "high", 7.5, "", "", "d", None, None,
          datetime(2031, 6, 1), "high", 8.0, 0.9, True) for v in values],
        schemas.SCORED,
    )


def test_scored_table_is_replaced_whole(spark, scratch):
    path = os.path.join(scratch, "scored")
    tables.replace_scored(spark, scored_rows(spark, ["a", "b", "c"]), path)
    back = tables.replace_scored(spark, scored_rows(spark, ["x", "x"]), path)
    assert sorted(r.indicator_value for r in back.collect()) == ["x", "x"]
    assert back.schema == schemas.SCORED or [f.name for f in back.schema] == schemas.SCORED_COLUMNS
