"""Hand-built feed rows with odd values: flattening and normalisation edge cases.

All indicators, names and times below are made up for the tests.
"""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.operators import dedup, flatten, normalize
from ioclake.sources import feeds as feed_source

AS_OF = "2031-06-01T00:00:00Z"


def abuse_pages(spark, items, seq=1):
    rows = [(seq, datetime(2031, 6, 1, tzinfo=timezone.utc), items)]
    return spark.createDataFrame(rows, schemas.ABUSE_PAGES)


def abuse_item(ip="192.0.2.1", score=50, reports=None, isp=None, when=None, country=None):
    return (ip, score, country, None, isp, None, reports, when, None)


def test_abuse_bands_follow_confidence(spark):
    scores = [100, 90, 89, 70, 69, 40, 39, 1, 0]
    pages = abuse_pages(spark, [abuse_item(ip=f"192.0.2.{i}", score=s) for i, s in enumerate(scores)])
    rows = normalize.normalize_abuseipdb(flatten.flatten_abuse(pages), AS_OF).orderBy("ingest_pos").collect()
    assert [r.severity for r in rows] == [
        "critical", "critical", "high", "high", "medium", "medium", "low", "low", "info"
    ]
    assert rows[2].severity_score == 8.9


def test_abuse_missing_counts_read_na(spark):
    pages = abuse_pages(spark, [abuse_item(reports=None, isp=None), abuse_item(ip=None, score=None)])
    rows = normalize.normalize_abuseipdb(flatten.flatten_abuse(pages), AS_OF).orderBy("ingest_pos").collect()
    assert rows[0].description == "Reported N/A times. ISP: N/A"
    assert rows[1].record_id == "abuse_" and rows[1].severity_score == 0.0 and rows[1].severity == "info"


def test_null_or_empty_pages_give_no_rows(spark):
    pages = spark.createDataFrame(
        [(1, datetime(2031, 6, 1), None), (2, datetime(2031, 6, 1), [])], schemas.ABUSE_PAGES
    )
    assert flatten.flatten_abuse(pages).count() == 0


def otx_pages(spark, pulses, seq=1):
    return spark.createDataFrame([(seq, datetime(2031, 6, 1), pulses, None)], schemas.OTX_PAGES)


def pulse(pid, indicators, tags=None, name="Pulse", modified="2031-05-01T00:00:00"):
    return (pid, name, tags, modified, indicators)


def test_otx_keeps_only_exact_types(spark):
    pages = otx_pages(spark, [
        pulse("p1", [("2001:db8::1", "IPv6", None), ("h.example", "hostname", None),
                     ("192.0.2.9", "ipv4", None)]),
        pulse("p2", None),
        pulse("p3", [("192.0.2.10", "IPv4", None)]),
    ])
    rows = flatten.flatten_otx(pages).collect()
    assert len(rows) == 1
    # The kept indicator is the fourth of the page, counting every type.
    assert rows[0].indicator == "192.0.2.10" and rows[0].page_pos == 3 and rows[0].pulse_pos == 2


def test_otx_threat_from_tags(spark):
    cases = [["Phishing", "Malware"], ["ransomware", "botnet"], ["ransomware"], ["captcha"], []]
    pages = otx_pages(spark, [pulse(f"p{i}", [("a.example.com", "domain", None)], tags=t)
                              for i, t in enumerate(cases)])
    rows = normalize.normalize_otx(flatten.flatten_otx(pages), AS_OF).orderBy("ingest_pos").collect()
    assert [r.threat_type for r in rows] == ["malware", "botnet", "malware", "apt", "suspicious"]
    assert rows[0].tags == "Phishing, Malware"


def test_otx_shared_prefix_urls_keep_both_rows(spark):
    urls = ["http://example.com/aaaaaaaaaa/1", "http://example.com/aaaaaaaaaa/2"]
    pages = otx_pages(spark, [pulse("p", [(u, "URL", None) for u in urls])])
    rows = dedup.dedup_indicators(normalize.normalize_otx(flatten.flatten_otx(pages), AS_OF)).collect()
    assert len(rows) == 2 and rows[0].record_id == rows[1].record_id


def vt_lookups(spark, counts):
    rows = []
    for i, c in enumerate(counts):
        stats = None if c is None else c
        rows.append((i, datetime(2031, 6, 1), (f"203.0.113.{i}", "ip_address",
                     (stats, None, None, None, ["a", None, "b"], "1930013250")), None))
    return spark.createDataFrame(rows, schemas.VT_LOOKUPS)


def test_vt_scores_by_detection_share(spark):
    counts = [(0, 0, 0, 0), (1, 0, 15, 0), (5, 0, 5, 0), (6, 0, 0, 0), None]
    flat = flatten.flatten_vt(vt_lookups(spark, counts)).withColumn("indicator_type", F.lit("ip_address"))
    rows = normalize.normalize_virustotal(flat, AS_OF).orderBy("ingest_seq").collect()
    assert [(r.severity_score, r.severity) for r in rows] == [
        (0.0, "info"), (0.62, "low"), (5.0, "medium"), (10.0, "critical"), (0.0, "info")
    ]
    assert [r.threat_type for r in rows][2:4] == ["suspicious", "malware"]
    assert rows[0].tags == "a, b"
    assert rows[0].last_seen == datetime.fromtimestamp(1930013250)


def test_vt_watchlist_is_exact_and_typed(spark):
    flat = flatten.flatten_vt(vt_lookups(spark, [(1, 0, 0, 0)]))
    watch = spark.createDataFrame(
        [("203.0.113.0", "ip_address", datetime(2031, 1, 1), None),
         ("203.0.113.0", "ip_address", datetime(2031, 1, 2), None),
         ("203.0.113.0", None, datetime(2031, 1, 2), None),
         ("203.0.113.00", "ip_address", datetime(2031, 1, 2), None)],
        schemas.WATCHLIST,
    )
    rows = flatten.attach_watchlist(flat, watch).collect()
    assert sorted((r.indicator_type or "") for r in rows) == ["", "ip_address"]


def cve(cid, descriptions=None, v31=None, v30=None, v2=None, weaknesses=None, configurations=None,
        modified="2031-05-30T00:00:00.000"):
    return (cid, "2030-01-01T00:00:00", modified, "Analyzed", descriptions, (v31, v30, v2),
            weaknesses, configurations)


def nvd_items(spark, records):
    return spark.createDataFrame(
        [(i, datetime(2031, 6, 1), r) for i, r in enumerate(records)], schemas.CVE_ITEMS
    )


def test_nvd_description_and_metrics(spark):
    long_text = "x" * 301
    records = [
        cve("CVE-1", descriptions=[("es", "hola")], v31=[], v2=[("HIGH", (7.5, None))]),
        cve("CVE-2", descriptions=[("en", None), ("en", long_text)],
            v31=[("", (None, "CRITICAL"))], v2=[("LOW", (2.0, None))]),
        cve("CVE-3", descriptions=None, v31=None, v30=None, v2=None),
    ]
    rows = flatten.flatten_nvd(nvd_items(spark, records)).orderBy("ingest_seq").collect()
    assert rows[0].description == "No description available"
    assert (rows[0].cvss_score, rows[0].cvss_severity) == (7.5, "HIGH")
    assert len(rows[1].description) == 300
    assert (rows[1].cvss_score, rows[1].cvss_severity) == (None, "CRITICAL")
    assert (rows[2].cvss_score, rows[2].cvss_severity) == (None, None)


def test_nvd_weaknesses_and_products(spark):
    weak = [([("CWE-79",), ("CWE-79",)],), (None,), ([(None,)],)]
    matches = [(True, "a"), (False, "b"), (True, "c"), (None, "d"), (True, None), (True, "e"), (True, "f")]
    config = [([(matches[:3],), (None,)],), (None,), ([(matches[3:],)],)]
    rows = flatten.flatten_nvd(nvd_items(spark, [cve("CVE-9", weaknesses=weak, configurations=config)])).collect()
    assert rows[0].cwe == "CWE-79, CWE-79"
    assert rows[0].affected_products == "a | c | e"


def test_nvd_label_beats_score(spark):
    flat = spark.createDataFrame(
        [(i, f"CVE-{i}", None, None, None, "d", s, lab, "", "")
         for i, (s, lab) in enumerate([(10.0, "HIGH"), (0.0, "LOW"), (9.8, None), (9.8, ""),
                                       (None, None), (float("nan"), "weird"), (4.444, "none")])],
        "ingest_seq long, cve_id string, published string, last_modified string, status string, "
        "description string, cvss_score double, cvss_severity string, cwe string, affected_products string",
    )
    rows = normalize.normalize_nvd(flat, AS_OF).orderBy("ingest_seq").collect()
    assert [r.severity for r in rows] == ["high", "low", "info", "critical", "info", "info", "info"]
    assert rows[4].severity_score is None and rows[5].severity_score is None
    assert rows[6].severity_score == 4.44


def test_no_feeds_give_full_empty_schema(spark):
    empty = normalize.union_unified(spark, [])
    assert empty.count() == 0 and empty.columns == schemas.BATCH_UNIFIED_COLUMNS


def test_dedup_keeps_first_per_feed_and_is_idempotent(spark):
    rows = [
        ("a", "otx", "domain", "Example.com", 2, 0),
        ("b", "otx", "domain", "example.com", 1, 5),
        ("c", "otx", "domain", "example.com", 1, 3),
        ("d", "abuseipdb", "ip", "example.com", 9, 0),
        ("e", "otx", "domain", None, 4, 0),
        ("f", "otx", "domain", None, 3, 0),
    ]
    unified = spark.createDataFrame(
        [(rid, src, t, v, "x", "low", 1.0, "", "", "", None, None, None, seq, pos)
         for rid, src, t, v, seq, pos in rows],
        schemas.BATCH_UNIFIED,
    )
    once = dedup.dedup_indicators(unified)
    assert sorted(r.record_id for r in once.collect()) == ["a", "c", "d", "f"]
    twice = dedup.dedup_indicators(once.repartition(5))
    assert sorted(r.record_id for r in twice.collect()) == ["a", "c", "d", "f"]
    counted, removed = dedup.dedup_counted(unified)
    assert counted.count() == once.count() and removed() == 2


def test_feed_scan_isolates_failed_and_unknown_feeds(spark, sf001, scratch):
    partial = os.path.join(scratch, "tables")
    os.makedirs(partial)
    shutil.copy(os.path.join(sf001, "abuse_pages.parquet"), partial)
    with open(os.path.join(partial, "cve_items.parquet"), "w") as broken:
        broken.write("not parquet")
    rows = {r.source: r for r in feed_source.feed_scan(spark, partial, ["abuseipdb", "otx", "nvd", "x", "x"]).collect()}
    assert set(rows) == {"abuseipdb", "otx", "nvd", "x"}
    assert rows["abuseipdb"].status == "ok" and rows["abuseipdb"].records > 0
    assert (rows["otx"].status, rows["otx"].pages, rows["otx"].records) == ("failed", 0, 0)
    assert rows["otx"].error and rows["nvd"].status == "failed"
    assert (rows["x"].status, rows["x"].error) == ("unknown", None)


def test_request_limits_keep_arrival_order(spark):
    pages = abuse_pages(spark, [abuse_item(ip=f"192.0.2.{i}", score=s) for i, s in enumerate([95, 80, 90, None, 99])])
    flat = flatten.flatten_abuse(pages)
    assert [r.item_pos for r in flatten.select_abuse(flat).orderBy("item_pos").collect()] == [0, 2, 4]
    assert [r.item_pos for r in flatten.select_abuse(flat, limit=2).collect()] == [0, 2]


def test_recent_window_includes_both_ends(spark):
    flat = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["2031-05-25T00:00:00", "2031-06-01T00:00:00Z", "2031-05-24T23:59:59",
                                       "1930013250", None, "2031-05-31T20:00:00-05:00"])],
        "ingest_seq long, last_modified string",
    )
    as_of = normalize.as_of_column(AS_OF)
    kept = [r.ingest_seq for r in flatten.recent_nvd(flat, as_of).orderBy("ingest_seq").collect()]
    assert kept == [0, 1]
    assert flatten.recent_nvd(flat, as_of, limit=1).first().ingest_seq == 0


def test_landed_json_routes_corrupt_lines_to_rejects(spark, scratch):
    # Made-up landed IP-reputation pages; the third line is deliberately truncated.
    lines = [
        '{"ingest_seq": 1, "fetched_at": "2031-06-01T00:00:00Z", "data": [{"ipAddress": "192.0.2.1", '
        '"abuseConfidenceScore": 95}]}',
        '{"ingest_seq": 2, "fetched_at": "2031-06-01T01:00:00Z", "data": []}',
        '{"ingest_seq": 3, "fetched_at": "2031-06-01T02:00:00Z", "data": [{"ipAdd',
    ]
    path = os.path.join(scratch, "abuse.json")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows, rejects = feed_source.read_landed_json(spark, path, "abuse_pages")
    assert sorted(r.ingest_seq for r in rows.collect()) == [1, 2]
    assert rejects.count() == 1 and rejects.first().record.startswith('{"ingest_seq": 3')
    flat = flatten.flatten_abuse(rows).collect()
    assert [(r.ip_address, r.confidence_score) for r in flat] == [("192.0.2.1", 95)]
