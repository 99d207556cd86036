"""Plan shapes that matter at scale: no Python UDFs, pruned scans, one exchange for dedup."""

from __future__ import annotations

from ioclake.jobs import blocklists, reports
from ioclake.operators import dedup, normalize
from ioclake.sources import feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unified(spark, tables_dir):
    """All feeds flattened, normalised and stacked in one plan."""
    frames = [normalize.normalize(name, feeds.read_feed(spark, tables_dir, name).flat(), "2031-06-01T00:00:00Z") for name in feeds.ALL_FEEDS]
    return normalize.union_unified(spark, frames)


def test_no_python_udfs(spark, sf001):
    for df in (unified(spark, sf001), reports.search_indicators(spark, sf001),
               blocklists.structured_rules(spark, sf001)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_dedup_limits_before_one_exchange(spark, sf001):
    text = plan(dedup.dedup_indicators(unified(spark, sf001)))
    assert "WindowGroupLimit" in text
    assert text.count("Exchange hashpartitioning(source") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(reports.severity_breakdown(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "threat_history" in line]
    assert scan and all("description" not in line for line in scan)
