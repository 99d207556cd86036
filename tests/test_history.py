"""The rebuilt history and the backtest against plain restatements over the same tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.jobs import feeds, models, store
from ioclake.plans.history import next_run
from ioclake.plans.models import backtest
from ioclake.session import read_table
from ioclake.sources.store import read_stored

PAGES = {"abuseipdb": "abuse_pages", "otx": "otx_pages", "virustotal": "vt_lookups", "nvd": "cve_items"}


def test_a_response_belongs_to_the_next_run(spark):
    times = ["2031-03-01 01:59:59.999999", "2031-03-01 02:00:00", "2031-03-01 02:00:00.000001", "1969-12-31 03:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(next_run(F.col("t").cast("timestamp"), "02:00").cast("string"))
    days = ["2031-03-01", "2031-03-01", "2031-03-02", "1970-01-01"]
    assert [r[0] for r in df.collect()] == [f"{day} 02:00:00" for day in days]


def run_of(fetched: datetime) -> str:
    day = fetched.astimezone(timezone.utc) - timedelta(hours=2)
    days = day.date() + timedelta(days=day.time() != datetime.min.time())
    return days.strftime("%Y%m%d_020000")


def test_rebuilt_runs_hold_the_first_row_of_each_day(spark, sf001, scratch):
    fetched = {
        (source, r[0]): r[1] for source, table in PAGES.items() for r in read_table(spark, sf001, table).select("ingest_seq", "fetched_at").collect()
    }
    runs = defaultdict(dict)
    order = lambda r: (r.ingest_seq, r.ingest_pos, r.indicator_type)
    for row in feeds.union_feeds(spark, sf001).collect():
        first = runs[run_of(fetched[row.source, row.ingest_seq])]
        key = (row.source, row.indicator_value)
        first[key] = min(first.get(key, row), row, key=order)
    same = [c for c in schemas.UNIFIED_COLUMNS if c != "pipeline_timestamp"]
    expected = Counter((run, *(r[c] for c in same)) for run, rows in runs.items() for r in rows.values())
    history = os.path.join(scratch, "history")
    for _ in range(2):  # the second time replaces the runs
        rebuilt = store.history_rebuild(spark, sf001, history)
        assert Counter(map(tuple, rebuilt.select("run_id", *same).collect())) == expected
        assert read_stored(spark, history).count() == expected.total()
    assert rebuilt.where("date_format(pipeline_timestamp, 'yyyyMMdd_HHmmss') != run_id").count() == 0
    assert len(runs) > 5


def test_backtest_tells_known_from_new_indicators(spark, sf001):
    rows = read_table(spark, sf001, "threat_history").select("run_id", "source", "indicator_value", "severity").collect()
    runs = sorted({r.run_id for r in rows})
    tested = set(runs[-(-len(runs) // 5) * -1 :])
    seen = {(r.source, r.indicator_value) for r in rows if r.run_id not in tested}
    counts = Counter((r.run_id, (r.source, r.indicator_value) in seen) for r in rows if r.run_id in tested)
    label = lambda r: max(["info", "low", "medium", "high", "critical"].index(r.severity), 0)
    usual = min(Counter(label(r) for r in rows if r.run_id not in tested).items(), key=lambda i: (-i[1], i[0]))[0]
    right = Counter((r.run_id, (r.source, r.indicator_value) in seen) for r in rows if r.run_id in tested and label(r) == usual)
    found = models.model_backtest(spark, sf001).collect()
    assert {(r.run_id, r.known): r["count"] for r in found} == counts
    assert all(abs(r.baseline - right[r.run_id, r.known] / counts[r.run_id, r.known]) < 1e-9 for r in found)
    total = lambda name: sum(r["count"] * r[name] for r in found)
    assert total("accuracy") > total("baseline") and all(0 <= r.accuracy <= 1 for r in found)


def test_backtest_needs_earlier_rows(spark, sf001):
    history = read_table(spark, sf001, "threat_history")
    few = history.orderBy("run_id").limit(20)
    assert backtest(spark, few).count() == backtest(spark, history.limit(0)).count() == 0
