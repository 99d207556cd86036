"""Each job against its reference SQL, run by DuckDB over the same parquet tables.

Runs on the smallest tables and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from ioclake.jobs import blocklists, feeds, models, reports, store, streams
from ioclake.ml import evaluation
from ioclake.ml import features as ml_features
from ioclake.operators import blocklists as bl_sql
from ioclake.operators import context as context_sql
from ioclake.operators import dedup as dedup_sql
from ioclake.operators import flatten as flatten_sql
from ioclake.operators import insights as insights_sql
from ioclake.operators import normalize as normalize_sql
from ioclake.operators import reports as reports_sql
from ioclake.sources import feeds as feed_sql
from ioclake.sources import logs as logs_sql
from ioclake.sources import store as store_sql
from oracle import assert_same

CASES = [
    (feeds.feed_scan, feed_sql.FEED_SCAN_SQL),
    (feeds.abuse_flatten, flatten_sql.ABUSE_FLATTEN_SQL),
    (feeds.abuse_select, flatten_sql.ABUSE_SELECT_SQL),
    (feeds.otx_flatten, flatten_sql.OTX_FLATTEN_SQL),
    (feeds.vt_flatten, flatten_sql.VT_FLATTEN_SQL),
    (feeds.vt_watchlist, flatten_sql.VT_WATCHLIST_SQL),
    (feeds.watchlist_misses, flatten_sql.WATCHLIST_MISSES_SQL),
    (feeds.nvd_flatten, flatten_sql.NVD_FLATTEN_SQL),
    (feeds.nvd_recent, flatten_sql.NVD_RECENT_SQL),
    (feeds.nvd_description, flatten_sql.NVD_DESCRIPTION_SQL),
    (feeds.nvd_cvss, flatten_sql.NVD_CVSS_SQL),
    (feeds.nvd_cwe, flatten_sql.NVD_CWE_SQL),
    (feeds.nvd_products, flatten_sql.NVD_PRODUCTS_SQL),
    (feeds.normalize_abuseipdb, normalize_sql.NORMALIZE_ABUSEIPDB_SQL),
    (feeds.normalize_otx, normalize_sql.NORMALIZE_OTX_SQL),
    (feeds.normalize_virustotal, normalize_sql.NORMALIZE_VIRUSTOTAL_SQL),
    (feeds.normalize_nvd, normalize_sql.NORMALIZE_NVD_SQL),
    (feeds.union_feeds, normalize_sql.UNION_FEEDS_SQL),
    (feeds.dedup_indicators, dedup_sql.DEDUP_INDICATORS_SQL),
    (feeds.rank_by_score, dedup_sql.RANK_BY_SCORE_SQL),
    (feeds.feed_severity_summary, reports_sql.FEED_SEVERITY_SUMMARY_SQL),
    (feeds.threat_stats, reports_sql.THREAT_STATS_SQL),
    (reports.stored_scan, store_sql.STORED_SCAN_SQL),
    (reports.latest_snapshot, store_sql.LATEST_SNAPSHOT_SQL),
    (reports.filter_threats, reports_sql.FILTER_THREATS_SQL),
    (reports.search_indicators, reports_sql.SEARCH_INDICATORS_SQL),
    (reports.top_countries, reports_sql.TOP_COUNTRIES_SQL),
    (reports.overview_kpis, reports_sql.OVERVIEW_KPIS_SQL),
    (reports.severity_breakdown, reports_sql.SEVERITY_BREAKDOWN_SQL),
    (reports.source_breakdown, reports_sql.SOURCE_BREAKDOWN_SQL),
    (reports.threat_type_breakdown, reports_sql.THREAT_TYPE_BREAKDOWN_SQL),
    (reports.critical_history, reports_sql.CRITICAL_HISTORY_SQL),
    (reports.prediction_summary, reports_sql.PREDICTION_SUMMARY_SQL),
    (reports.log_tail, logs_sql.LOG_TAIL_SQL),
    (reports.recent_alerts, logs_sql.RECENT_ALERTS_SQL),
    (reports.alert_severity_counts, logs_sql.ALERT_SEVERITY_COUNTS_SQL),
    (reports.blocklist_scan, logs_sql.BLOCKLIST_SCAN_SQL),
    (reports.run_ledger_scan, store_sql.RUN_LEDGER_SCAN_SQL),
    (reports.recent_runs, store_sql.RECENT_RUNS_SQL),
    (store.snapshot_parquet, store.SNAPSHOT_PARQUET_SQL),
    (store.snapshot_json, store.SNAPSHOT_JSON_SQL),
    (store.history_append, store.HISTORY_APPEND_SQL),
    (store.batch_threat_run, store.BATCH_THREAT_RUN_SQL),
    (models.threat_features, ml_features.THREAT_FEATURES_SQL),
    (models.severity_labels, ml_features.SEVERITY_LABELS_SQL),
    (models.training_gate, ml_features.TRAINING_GATE_SQL),
    (models.class_weights, ml_features.CLASS_WEIGHTS_SQL),
    (models.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (blocklists.block_candidates, bl_sql.BLOCK_CANDIDATES_SQL),
    (blocklists.ip_blocklist, bl_sql.IP_BLOCKLIST_SQL),
    (blocklists.domain_blocklist, bl_sql.DOMAIN_BLOCKLIST_SQL),
    (blocklists.ipset_rules, bl_sql.IPSET_RULES_SQL),
    (blocklists.hosts_rules, bl_sql.HOSTS_RULES_SQL),
    (blocklists.structured_rules, bl_sql.STRUCTURED_RULES_SQL),
    (blocklists.block_report, bl_sql.BLOCK_REPORT_SQL),
    (blocklists.enforcement_status, bl_sql.ENFORCEMENT_STATUS_SQL),
    (streams.stream_source, streams.STREAM_SOURCE_SQL),
    (streams.stream_rejects, streams.STREAM_REJECTS_SQL),
    (reports.indicator_history, insights_sql.INDICATOR_HISTORY_SQL),
    (reports.severity_drift, insights_sql.SEVERITY_DRIFT_SQL),
    (feeds.feed_freshness, insights_sql.FEED_FRESHNESS_SQL),
    (feeds.watchlist_coverage, insights_sql.WATCHLIST_COVERAGE_SQL),
    (reports.alert_rate, logs_sql.ALERT_RATE_SQL),
    (reports.corroborated_indicators, insights_sql.CORROBORATED_INDICATORS_SQL),
    (reports.unblocked_alerts, logs_sql.UNBLOCKED_ALERTS_SQL),
    (feeds.vendor_exposure, insights_sql.VENDOR_EXPOSURE_SQL),
    (reports.alert_context, context_sql.ALERT_CONTEXT_SQL),
    (feeds.targeted_vulnerabilities, context_sql.TARGETED_VULNERABILITIES_SQL),
    (blocklists.blocklist_diff, bl_sql.BLOCKLIST_DIFF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables under the test data folder")
    assert_same(job(spark, tables_dir), tables_dir, sql)
