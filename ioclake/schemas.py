"""Declared schemas of every table the jobs read or write.

Nothing is ever inferred: landed feed responses, flat feed tables, the unified
threat table and the logs all have a fixed Spark schema here, so a changed feed
shape fails loudly at read time instead of drifting silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- landed feeds

ABUSE_ITEM = _struct(
    ("ipAddress", S), ("abuseConfidenceScore", I), ("countryCode", S), ("usageType", S),
    ("isp", S), ("domain", S), ("totalReports", L), ("lastReportedAt", S),
    ("numDistinctUsers", L),
)
ABUSE_PAGES = _struct(("ingest_seq", L), ("fetched_at", TS), ("data", T.ArrayType(ABUSE_ITEM)))

OTX_INDICATOR = _struct(("indicator", S), ("type", S), ("description", S))
OTX_PULSE = _struct(
    ("id", S), ("name", S), ("tags", T.ArrayType(S)), ("modified", S),
    ("indicators", T.ArrayType(OTX_INDICATOR)),
)
OTX_PAGES = _struct(
    ("ingest_seq", L), ("fetched_at", TS), ("results", T.ArrayType(OTX_PULSE)), ("next", S),
)

VT_STATS = _struct(("malicious", I), ("suspicious", I), ("harmless", I), ("undetected", I))
VT_ATTRIBUTES = _struct(
    ("last_analysis_stats", VT_STATS), ("reputation", I), ("country", S), ("as_owner", S),
    ("tags", T.ArrayType(S)), ("last_analysis_date", S),
)
VT_LOOKUPS = _struct(
    ("ingest_seq", L), ("fetched_at", TS),
    ("data", _struct(("id", S), ("type", S), ("attributes", VT_ATTRIBUTES))),
    ("error", _struct(("code", S), ("message", S))),
)

WATCHLIST = _struct(("indicator", S), ("indicator_type", S), ("added_at", TS), ("note", S))

CVSS_METRIC = _struct(
    ("baseSeverity", S), ("cvssData", _struct(("baseScore", D), ("baseSeverity", S))),
)
CVE = _struct(
    ("id", S), ("published", S), ("lastModified", S), ("vulnStatus", S),
    ("descriptions", T.ArrayType(_struct(("lang", S), ("value", S)))),
    ("metrics", _struct(
        ("cvssMetricV31", T.ArrayType(CVSS_METRIC)),
        ("cvssMetricV30", T.ArrayType(CVSS_METRIC)),
        ("cvssMetricV2", T.ArrayType(CVSS_METRIC)),
    )),
    ("weaknesses", T.ArrayType(_struct(("description", T.ArrayType(_struct(("value", S))))))),
    ("configurations", T.ArrayType(_struct(("nodes", T.ArrayType(_struct(
        ("cpeMatch", T.ArrayType(_struct(("vulnerable", B), ("criteria", S)))),
    )))))),
)
CVE_ITEMS = _struct(("ingest_seq", L), ("fetched_at", TS), ("cve", CVE))

FEED_MESSAGES = _struct(
    ("topic", S), ("partition", I), ("offset", L), ("msg_key", S), ("value", S),
    ("msg_time", TS),
)

# ------------------------------------------------------------- flat feed rows
# The flat payload columns of each feed: what a flattened row carries and
# what one raw stream message holds as JSON.

ABUSE_FLAT_FIELDS = [
    ("ip_address", S), ("confidence_score", I), ("country_code", S), ("usage_type", S),
    ("isp", S), ("domain", S), ("total_reports", L), ("last_reported_at", S),
    ("distinct_reporters", L),
]
OTX_FLAT_FIELDS = [
    ("indicator", S), ("indicator_type", S), ("pulse_name", S), ("pulse_id", S), ("tags", S),
    ("pulse_modified", S), ("description", S),
]
VT_FLAT_FIELDS = [
    ("indicator", S), ("indicator_type", S), ("malicious_count", I), ("suspicious_count", I),
    ("harmless_count", I), ("undetected_count", I), ("reputation", I), ("country", S),
    ("as_owner", S), ("tags", S), ("last_analysis_date", S),
]
NVD_FLAT_FIELDS = [
    ("cve_id", S), ("published", S), ("last_modified", S), ("status", S), ("description", S),
    ("cvss_score", D), ("cvss_severity", S), ("cwe", S), ("affected_products", S),
]

FLAT_FIELDS = {
    "abuseipdb": ABUSE_FLAT_FIELDS,
    "otx": OTX_FLAT_FIELDS,
    "virustotal": VT_FLAT_FIELDS,
    "nvd": NVD_FLAT_FIELDS,
}

# ---------------------------------------------------------------- unified rows

UNIFIED_FIELDS = [
    ("record_id", S), ("source", S), ("indicator_type", S), ("indicator_value", S),
    ("threat_type", S), ("severity", S), ("severity_score", D), ("country", S), ("tags", S),
    ("description", S), ("first_seen", TS), ("last_seen", TS), ("pipeline_timestamp", TS),
]
UNIFIED_COLUMNS = [name for name, _ in UNIFIED_FIELDS]

# Unified rows of one batch run, with the arrival order they were read in.
BATCH_UNIFIED = _struct(*UNIFIED_FIELDS, ("ingest_seq", L), ("ingest_pos", I))
BATCH_UNIFIED_COLUMNS = BATCH_UNIFIED.fieldNames()

# Stored rows: the unified columns plus the run they belong to.
STORED = _struct(*UNIFIED_FIELDS, ("run_id", S))
STORED_COLUMNS = STORED.fieldNames()

PREDICTION_FIELDS = [
    ("predicted_severity", S), ("predicted_score", D), ("confidence", D),
    ("block_recommended", B),
]
SCORED = _struct(*UNIFIED_FIELDS, *PREDICTION_FIELDS)
SCORED_COLUMNS = SCORED.fieldNames()

# ------------------------------------------------------------------- the logs

NAME_COUNTS = T.ArrayType(_struct(("name", S), ("n", L)))
RUN_LEDGER = _struct(
    ("ledger_seq", L), ("status", S), ("run_start", S), ("run_end", S),
    ("duration_seconds", D), ("sources_run", T.ArrayType(S)),
    ("errors", T.ArrayType(_struct(("source", S), ("message", S)))),
    ("stats", _struct(
        ("total_records", L), ("by_source", NAME_COUNTS), ("by_severity", NAME_COUNTS),
        ("by_indicator_type", NAME_COUNTS), ("by_threat_type", NAME_COUNTS),
        ("critical_count", L), ("high_count", L), ("avg_score", D),
    )),
    ("files", _struct(
        ("total_saved", L), ("run_timestamp", S), ("parquet_path", S), ("json_path", S),
    )),
    ("ml", _struct(
        ("total", L), ("by_predicted_severity", NAME_COUNTS), ("to_block", L),
        ("avg_confidence", D),
    )),
    ("firewall", _struct(
        ("status", S), ("total_blocked", L), ("ips_blocked", L), ("domains_blocked", L),
    )),
)

LOG_LINES = _struct(("log_seq", L), ("file", S), ("written_at", TS), ("line", S))

# Table name -> declared schema, for every table the jobs read by name.
TABLES = {
    "abuse_pages": ABUSE_PAGES,
    "otx_pages": OTX_PAGES,
    "vt_lookups": VT_LOOKUPS,
    "watchlist": WATCHLIST,
    "cve_items": CVE_ITEMS,
    "feed_messages": FEED_MESSAGES,
    "threat_history": STORED,
    "scored_threats": SCORED,
    "run_ledger": RUN_LEDGER,
    "log_lines": LOG_LINES,
}
