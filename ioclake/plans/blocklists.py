"""The block-list update: from the scored table to list files, scripts, rules and a report.

Nothing is written on a dry run, when no row is flagged, or when the scored
table has no flag column; earlier files then stay as they were. Each file is a
folder of ordered text part files (see ``sinks.text``).
"""

from __future__ import annotations

import json
import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.times import iso_utc_text
from ioclake.operators import blocklists as bl
from ioclake.operators.normalize import as_of_column
from ioclake.sinks.text import write_json_list, write_lines
from ioclake.sources.documents import read_rules_document

IP_FILE = "block_ips"
DOMAIN_FILE = "block_domains"
SCRIPT_FILE = "ipset_rules.sh"
HOSTS_FILE = "hosts_block"
RULES_FILE = "firewall_rules"
REPORT_FILE = "block_report"

log = logging.getLogger(__name__)


def _stamp(spark: SparkSession, as_of) -> str:
    return spark.range(1).select(iso_utc_text(as_of_column(as_of))).first()[0]


def write_ip_list(spark: SparkSession, ips: DataFrame, total: int, out_dir: str, as_of,
                  single_file: bool = False) -> None:
    """The IP list, one address a line under a heading."""
    heading = [f"# Threat block list, as of {_stamp(spark, as_of)}", f"# Total: {total} IPs", ""]
    body = ips.select("line", F.col("ip").alias("text"))
    write_lines(spark, heading, body, [], os.path.join(out_dir, IP_FILE), single_file)


def write_domain_list(spark: SparkSession, domains: DataFrame, total: int, out_dir: str, as_of,
                      single_file: bool = False) -> None:
    """The domain list, one domain a line under a heading."""
    heading = [f"# Threat domain block list, as of {_stamp(spark, as_of)}", f"# Total: {total} domains", ""]
    body = domains.select("line", F.col("domain").alias("text"))
    write_lines(spark, heading, body, [], os.path.join(out_dir, DOMAIN_FILE), single_file)


def write_ipset_script(spark: SparkSession, commands: DataFrame, total: int, out_dir: str, as_of,
                       single_file: bool = False) -> None:
    """The shell script that fills the set of blocked IPs and drops their traffic."""
    heading = ["#!/bin/bash", f"# Drops traffic of the IPs to block, as of {_stamp(spark, as_of)}; needs root", ""]
    footing = ["", f'echo "Blocked IPs: {total}"']
    write_lines(spark, heading, commands, footing, os.path.join(out_dir, SCRIPT_FILE), single_file)


def write_hosts_file(spark: SparkSession, lines: DataFrame, out_dir: str, as_of, single_file: bool = False) -> None:
    """The lines that make a hosts file answer blocked domains with no address."""
    heading = [f"# Sinkhole for the domains to block, as of {_stamp(spark, as_of)}", "# Append to a hosts file", ""]
    write_lines(spark, heading, lines, [], os.path.join(out_dir, HOSTS_FILE), single_file)


def write_rules(spark: SparkSession, rules: DataFrame, ips_blocked: int, domains_blocked: int, total: int,
                out_dir: str, as_of, single_file: bool = False) -> None:
    """One JSON document with the totals and the list of rules."""
    header = json.dumps({
        "generated_at": _stamp(spark, as_of), "total_rules": total,
        "ips_blocked": ips_blocked, "domains_blocked": domains_blocked, "rules": [],
    })
    fields = [iso_utc_text(F.col(c)).alias(c) if c == "generated_at" else F.col(c) for c in bl.RULE_COLUMNS]
    lines = rules.select(
        F.monotonically_increasing_id().alias("line"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("text"),
    )
    write_json_list(spark, header[:-2], lines, header[-2:], os.path.join(out_dir, RULES_FILE), single_file)


def write_report(report: DataFrame, out_dir: str) -> None:
    report.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, REPORT_FILE))


def blocklist_run(spark: SparkSession, scored: DataFrame, out_dir: str, as_of,
                  set_name: str = bl.DEFAULT_SET_NAME, dry_run: bool = False,
                  single_file: bool = False) -> DataFrame:
    """Write the block lists, ipset script, hosts file and rules, then the report; return the report."""
    if "block_recommended" not in scored.columns:
        return bl.failed_report(spark)
    candidates = bl.block_candidates(scored).persist(StorageLevel.MEMORY_AND_DISK)
    # Each numbered list feeds the report, its file and a script: compute it once.
    ips = bl.ip_blocklist(candidates).persist(StorageLevel.MEMORY_AND_DISK)
    domains = bl.domain_blocklist(candidates).persist(StorageLevel.MEMORY_AND_DISK)
    report = bl.block_report(candidates, ips, domains, dry_run).cache()
    summary = report.first()
    log.info("block-list update: %s, %s rules, %s IPs, %s domains", summary["status"],
             summary["total_blocked"], summary["ips_blocked"], summary["domains_blocked"])
    if summary["status"] != "success":
        for frame in (candidates, ips, domains):
            frame.unpersist()
        return report
    n_ips, n_domains = summary["ips_blocked"], summary["domains_blocked"]
    write_ip_list(spark, ips, n_ips, out_dir, as_of, single_file)
    write_domain_list(spark, domains, n_domains, out_dir, as_of, single_file)
    write_ipset_script(spark, bl.ipset_rules(spark, ips, set_name), n_ips, out_dir, as_of, single_file)
    write_hosts_file(spark, bl.hosts_rules(domains), out_dir, as_of, single_file)
    rules = bl.structured_rules(candidates, as_of_column(as_of))
    write_rules(spark, rules, n_ips, n_domains, summary["total_blocked"], out_dir, as_of, single_file)
    write_report(report, out_dir)
    for frame in (candidates, ips, domains):
        frame.unpersist()
    return report


def enforcement_dry_run(spark: SparkSession, rules_path: str, as_of, apply_log: str) -> DataFrame:
    """Dry-run the stored rules document: action counts and previews, appended to the apply log."""
    _, rules = read_rules_document(spark, rules_path)
    plan = bl.enforcement_plan(rules, as_of_column(as_of)).cache()
    bl.apply_log_line(plan).write.mode("append").text(apply_log)
    return plan
