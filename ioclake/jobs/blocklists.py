"""Block-list jobs over a tables folder, reading the scored threat table.

Each writes its file below ``out_dir`` (by default a new work folder) and returns
its rows. Where no row is flagged, earlier files stay as they were.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.times import iso_utc_text
from ioclake.operators import blocklists as bl
from ioclake.operators.normalize import as_of_column
from ioclake.plans import blocklists as plans
from ioclake.session import path_exists, read_table, table_path, work_dir
from ioclake.sources import logs
from ioclake.sources.documents import read_rules_document, read_run_history_document, write_run_history_document


def scored_as_of(spark: SparkSession, tables_dir: str) -> datetime:
    """The time of the scored table: its newest pipeline timestamp (one value to the driver)."""
    latest = read_table(spark, tables_dir, "scored_threats").agg(F.max("pipeline_timestamp")).first()[0]
    if latest is None:
        return datetime(1970, 1, 1, tzinfo=timezone.utc)
    return latest.astimezone(timezone.utc)


def _scored(spark, tables_dir) -> DataFrame:
    """The scored table with its declared schema, but only the columns that its files have."""
    stored = spark.read.parquet(table_path(tables_dir, "scored_threats")).columns
    scored = read_table(spark, tables_dir, "scored_threats")
    return scored.select(*(c for c in scored.columns if c in stored))


def _candidates(spark, tables_dir) -> DataFrame:
    return bl.block_candidates(_scored(spark, tables_dir))


def block_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged scored rows, classed as ip, domain or other by value."""
    return _candidates(spark, tables_dir)


def _target(spark: SparkSession, tables_dir: str, out_dir: str | None, as_of) -> tuple:
    """Where a job writes its file, and the time that the file states."""
    return out_dir or work_dir(spark, "blocklists"), as_of or scored_as_of(spark, tables_dir)


def ip_blocklist(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write the list of distinct IPs to block, in text order; return its rows."""
    candidates = _candidates(spark, tables_dir)
    ips = bl.ip_blocklist(candidates)
    if not candidates.isEmpty():
        plans.write_ip_list(spark, ips, ips.count(), *_target(spark, tables_dir, out_dir, as_of))
    return ips


def domain_blocklist(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write the list of distinct domains to block, in text order; return its rows."""
    candidates = _candidates(spark, tables_dir)
    domains = bl.domain_blocklist(candidates)
    if not candidates.isEmpty():
        plans.write_domain_list(spark, domains, domains.count(), *_target(spark, tables_dir, out_dir, as_of))
    return domains


def ipset_rules(spark: SparkSession, tables_dir: str, set_name: str = bl.DEFAULT_SET_NAME,
                out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write the ipset firewall script; return its command lines."""
    candidates = _candidates(spark, tables_dir)
    ips = bl.ip_blocklist(candidates)
    commands = bl.ipset_rules(spark, ips, set_name)
    if not candidates.isEmpty():
        plans.write_ipset_script(spark, commands, ips.count(), *_target(spark, tables_dir, out_dir, as_of))
    return commands


def hosts_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write the hosts file that sinks every blocked domain; return its lines."""
    candidates = _candidates(spark, tables_dir)
    lines = bl.hosts_rules(bl.domain_blocklist(candidates))
    if not candidates.isEmpty():
        plans.write_hosts_file(spark, lines, *_target(spark, tables_dir, out_dir, as_of))
    return lines


def structured_rules(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write the rules document, one block rule per flagged row; return the rules."""
    out_dir, as_of = _target(spark, tables_dir, out_dir, as_of)
    candidates = _candidates(spark, tables_dir)
    rules = bl.structured_rules(candidates, as_of_column(as_of))
    distinct = lambda kind: F.count_distinct(F.when(F.col("kind") == kind, F.col("value")))
    n_ips, n_domains, total = candidates.agg(distinct("ip"), distinct("domain"), F.count(F.lit(1))).first()
    if total:
        plans.write_rules(spark, rules, n_ips, n_domains, total, out_dir, as_of)
    return rules


def json_document_scan(spark: SparkSession, tables_dir: str, rules_path: str | None = None) -> DataFrame:
    """The typed rules of a stored rules document; without one, of the one that the scored table gives now."""
    if rules_path is None:
        out_dir = work_dir(spark, "rules")
        rules = structured_rules(spark, tables_dir, out_dir=out_dir)
        rules_path = os.path.join(out_dir, plans.RULES_FILE)
        if not path_exists(spark, rules_path):  # nothing is flagged
            return rules.limit(0)
    return read_rules_document(spark, rules_path)[1].select(*bl.RULE_COLUMNS)


def run_history_scan(spark: SparkSession, tables_dir: str, document_path: str | None = None) -> DataFrame:
    """The typed runs of a stored run-history document; without one, of the one that the run ledger gives now."""
    if document_path is None:
        document_path = work_dir(spark, "run-history")
        write_run_history_document(spark, read_table(spark, tables_dir, "run_ledger"), document_path)
    return read_run_history_document(spark, document_path)


def block_report(spark: SparkSession, tables_dir: str, dry_run: bool = False, out_dir: str | None = None) -> DataFrame:
    """What a block-list update over the scored table covers; written too, unless a dry run or nothing to do."""
    scored = _scored(spark, tables_dir)
    if "block_recommended" not in scored.columns:
        return bl.failed_report(spark)
    candidates = bl.block_candidates(scored)
    report = bl.block_report(candidates, bl.ip_blocklist(candidates), bl.domain_blocklist(candidates), dry_run)
    if report.first()["status"] == "success":
        plans.write_report(report, out_dir or work_dir(spark, "blocklists"))
    return report


def blocklist_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None,
                  set_name: str = bl.DEFAULT_SET_NAME, dry_run: bool = False) -> DataFrame:
    """Write every block-list file from the scored table and return the update report."""
    out_dir = out_dir or work_dir(spark, "blocklists")
    as_of = as_of or scored_as_of(spark, tables_dir)
    return plans.blocklist_run(spark, _scored(spark, tables_dir), out_dir, as_of, set_name, dry_run)


def enforcement_plan(spark: SparkSession, tables_dir: str, as_of=None,
                     apply_log: str | None = None) -> DataFrame:
    """Dry-run the rules: action counts and previews, appended to the apply log."""
    as_of = as_of or scored_as_of(spark, tables_dir)
    plan = bl.enforcement_plan(
        bl.structured_rules(_candidates(spark, tables_dir), as_of_column(as_of)), as_of_column(as_of)
    ).cache()
    log_path = apply_log or work_dir(spark, "apply-log")
    bl.apply_log_line(plan).write.mode("append").text(log_path)
    return plan


def enforcement_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row summarising blocked entries, rules, recent alerts and the last rule application."""
    as_of = as_of or scored_as_of(spark, tables_dir)
    lines = read_table(spark, tables_dir, "log_lines")
    blocked_ips = logs.blocklist_entries(lines, logs.IP_LIST).agg(F.count(F.lit(1)).alias("blocked_ips"))
    candidates = _candidates(spark, tables_dir)
    totals = bl.rule_totals(candidates, bl.ip_blocklist(candidates), bl.domain_blocklist(candidates))
    alerts = logs.log_tail(lines, logs.ALERT_LOG, 20).agg(F.count(F.lit(1)).alias("recent_alerts"))
    severities = logs.alert_severity_counts(lines).agg(
        F.coalesce(
            F.array_sort(F.collect_list(F.struct("severity", "count"))),
            F.array().cast("array<struct<severity:string,count:bigint>>"),
        ).alias("alert_severities")
    )
    applies = logs.log_tail(lines, logs.APPLY_LOG, 100, logs.APPLY_FIELDS)
    last_apply = applies.agg(F.max_by(F.col("doc"), F.col("log_seq")).alias("last"))
    return (
        blocked_ips.crossJoin(totals).crossJoin(alerts).crossJoin(severities).crossJoin(last_apply)
        .select(
            "blocked_ips",
            F.col("domains_blocked").alias("blocked_domains"),
            "total_rules",
            F.when(F.col("total_rules") > 0, iso_utc_text(as_of_column(as_of)))
            .otherwise(F.lit("never")).alias("rules_generated"),
            "recent_alerts",
            "alert_severities",
            F.coalesce(F.col("last.applied_at"), F.lit("never")).alias("last_rule_apply"),
            F.coalesce(F.col("last.status"), F.lit("n/a")).alias("last_apply_status"),
        )
    )


def blocklist_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs and domains the next update adds to or drops from the current block-list files."""
    lines = read_table(spark, tables_dir, "log_lines")
    return bl.blocklist_diff(
        logs.blocklist_entries(lines, logs.IP_LIST), logs.blocklist_entries(lines, logs.DOMAIN_LIST),
        _candidates(spark, tables_dir),
    )
