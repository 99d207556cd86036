"""Dashboard, log and ledger reports on small made-up rows."""

from __future__ import annotations

import json
from datetime import datetime

from ioclake import schemas
from ioclake.operators import reports
from ioclake.sources import logs, store


def stored(spark, rows):
    full = [
        (f"r{i}", src, itype, value, "malware", sev, score, country, "", "d", None, None,
         datetime(2031, 5, 1), run)
        for i, (src, itype, value, sev, score, country, run) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.STORED)


def test_latest_snapshot_keeps_only_newest_run(spark):
    history = stored(spark, [
        ("otx", "ip", "1", "low", 1.0, "", "20310101_000000"),
        ("otx", "ip", "2", "low", 1.0, "", "20310102_000000"),
        ("otx", "ip", "2", "low", 1.0, "", "20310102_000000"),
    ])
    assert store.latest_snapshot(history).count() == 2
    assert store.latest_snapshot(spark.createDataFrame([], schemas.STORED)).count() == 0


def test_filter_sets(spark):
    latest = stored(spark, [("otx", "ip", "1", "low", 1.0, "", "r"), ("nvd", "cve", "2", None, 1.0, "", "r")])
    assert reports.filter_threats(latest).count() == 1
    assert reports.filter_threats(latest, severities=[]).count() == 0
    assert reports.filter_threats(latest, sources=["nvd"]).count() == 0


def test_search_is_case_insensitive_regex(spark):
    latest = stored(spark, [
        ("nvd", "cve", "CVE-2024-1", "high", 7.0, "", "r"),
        ("abuseipdb", "ip", "123", "low", float("nan"), "", "r"),
        ("abuseipdb", "ip_address", "10.1.3.4", "low", 2.0, "", "r"),
        ("otx", "domain", None, "low", 9.0, "", "r"),
    ])
    got = reports.search_indicators(latest, "cve-2024").collect()
    assert [r.indicator_value for r in got] == ["CVE-2024-1"] and got[0].total == 1
    got = reports.search_indicators(latest, "1.3").orderBy("line").collect()
    assert [r.indicator_value for r in got] == ["10.1.3.4", "123"]
    assert reports.search_indicators(latest, None, "ip").count() == 1


def test_top_countries_counts_as_written(spark):
    latest = stored(spark, [("otx", "ip", str(i), "low", 1.0, c, "r")
                            for i, c in enumerate(["US", "us", "US", " DE", "", None])])
    got = [(r.country, r["count"], r["rank"]) for r in reports.top_countries(latest).collect()]
    assert sorted(got, key=lambda x: x[2]) == [("US", 2, 1), (" DE", 1, 2), ("us", 1, 3)]


def test_overview_without_rows(spark):
    latest = stored(spark, [("otx", "ip", "1", "low", None, "", "r")])
    row = reports.overview_kpis(latest, reports.filter_threats(latest, severities=["high"])).first()
    assert (row.total, row.filtered_out, row.avg_score) == (0, -1, 0.0)
    row = reports.overview_kpis(latest, reports.filter_threats(latest)).first()
    assert row.avg_score is None and row.active_sources == 1


def lines(spark, file, texts):
    return spark.createDataFrame(
        [(i, file, datetime(2031, 5, 1), t) for i, t in enumerate(texts)], schemas.LOG_LINES
    )


def test_log_tail_takes_lines_then_drops_bad_ones(spark):
    # Made-up alert lines, two of them deliberately truncated.
    good = [json.dumps({"severity": "high", "alert_timestamp": f"2031-05-01T00:00:{i:02d}+00:00"})
            for i in range(20)]
    texts = good[:5] + ['{"severity": "hi', "[1, 2]"] + good[5:18]
    log = lines(spark, logs.ALERT_LOG, ["not json"] * 5 + texts)
    assert logs.log_tail(log, logs.ALERT_LOG, 20).count() == 18


def test_alert_counts_default_unknown(spark):
    texts = [json.dumps({"severity": "critical"}), json.dumps({"severity": None}), json.dumps({})]
    log = lines(spark, logs.ALERT_LOG, texts)
    got = dict(logs.alert_severity_counts(log).collect())
    assert got == {"critical": 1, "unknown": 2}


def test_blocklist_entries_skip_comments_and_blanks(spark):
    log = lines(spark, logs.IP_LIST, ["# header", "", "10.0.0.1", "  ", "#x", "10.0.0.1"])
    assert [r.value for r in logs.blocklist_entries(log).orderBy("log_seq").collect()] == \
        ["10.0.0.1", "  ", "10.0.0.1"]


def test_prediction_summary_rolls_up(spark):
    scored = spark.createDataFrame(
        [("high", True, 0.9), ("high", True, 0.8), ("low", False, 0.5), (None, False, None)],
        "predicted_severity string, block_recommended boolean, confidence double",
    )
    got = {r.predicted_severity: (r["count"], r.to_block, r.avg_confidence)
           for r in reports.prediction_summary(scored).collect()}
    assert got == {"high": (2, 2, None), "low": (1, 0, None), None: (4, 2, 0.733)}
    assert reports.prediction_summary(scored.limit(0)).count() == 0
