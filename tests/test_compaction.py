"""Compacting a stored history keeps every row once, whatever happens before, during and after."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ioclake.jobs import store as jobs
from ioclake.session import read_table
from ioclake.sinks import tables
from ioclake.sinks.compaction import compact_history
from ioclake.sources.store import COMPACTED, history_folders, latest_snapshot, read_stored


def rows(df):
    # As text, NaN equals itself.
    return Counter(map(str, df.collect()))


def files(folder):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compacted_history_holds_the_same_rows(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    history = read_table(spark, tables_dir, "threat_history")
    compacted = jobs.history_compaction(spark, tables_dir)
    assert compacted.columns == history.columns and rows(compacted) == rows(history)


def test_runs_after_a_compaction_replace_only_themselves(spark, sf001, scratch):
    history = read_table(spark, sf001, "threat_history")
    path = os.path.join(scratch, "history")
    tables.write_runs(history, path)
    runs = history.select("run_id").distinct().count()
    assert files(path) >= runs > 1

    # A compaction that stopped before its end changes nothing.
    history.limit(5).write.parquet(os.path.join(path, COMPACTED, "000001", "rows"))
    os.remove(os.path.join(path, COMPACTED, "000001", "rows", "_SUCCESS"))
    assert rows(read_stored(spark, path)) == rows(history)

    assert compact_history(spark, path)
    assert files(history_folders(spark, path)[0]) == 1
    assert not compact_history(spark, path)
    assert rows(latest_snapshot(read_stored(spark, path))) == rows(latest_snapshot(history))

    run_id = history.agg(F.min("run_id")).first()[0]
    again = history.where(F.col("run_id") == run_id).limit(1)
    tables.write_run_partition(again, path, run_id)
    expected = rows(history.where(F.col("run_id") != run_id)) + rows(again)
    assert rows(read_stored(spark, path)) == expected
    assert compact_history(spark, path, file_bytes=20_000)
    assert rows(read_stored(spark, path)) == expected
    assert files(history_folders(spark, path)[0]) > 1


def test_a_missing_history_stays_missing(spark, scratch):
    path = os.path.join(scratch, "none")
    assert not compact_history(spark, path) and read_stored(spark, path).count() == 0
