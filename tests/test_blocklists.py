"""Block lists, scripts, reports and the update run on small made-up scored rows."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.jobs import blocklists as jobs
from ioclake.operators import blocklists as bl
from ioclake.plans.blocklists import blocklist_run, enforcement_dry_run, write_rules
from ioclake.session import read_table
from ioclake.sources.documents import read_rules_document, read_run_history_document

AS_OF = "2031-06-01T00:00:00Z"


@pytest.fixture()
def many_small_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def scored(spark, rows):
    full = [
        (f"r{i}", src, "ip", value, "malware", sev, 8.0, "US", "", "d" * 250, None, None,
         None, pred, 8.0, 0.9, flag)
        for i, (src, value, sev, pred, flag) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.SCORED)


def test_kinds_and_sorted_distinct_lists(spark):
    df = scored(spark, [
        ("abuseipdb", "10.0.0.2", "high", "high", True),
        ("virustotal", "10.0.0.2", "high", "high", True),
        ("otx", "10.0.0.10", "high", "critical", True),
        ("otx", "Bad.example.com", "high", "critical", True),
        ("otx", "bad.example.com", "high", "critical", True),
        ("nvd", "CVE-2024-1", "high", "critical", True),
        ("otx", "192.0.2.99", "low", "low", False),
    ])
    cands = bl.block_candidates(df)
    assert [r.ip for r in bl.ip_blocklist(cands).orderBy("line").collect()] == ["10.0.0.10", "10.0.0.2"]
    assert [r.domain for r in bl.domain_blocklist(cands).orderBy("line").collect()] == \
        ["Bad.example.com", "bad.example.com"]
    hosts = [r.text for r in bl.hosts_rules(bl.domain_blocklist(cands)).orderBy("line").collect()]
    assert hosts[:2] == ["0.0.0.0  Bad.example.com", "0.0.0.0  www.Bad.example.com"]
    script = [r.text for r in bl.ipset_rules(spark, bl.ip_blocklist(cands), "s").orderBy("line").collect()]
    assert script[0] == "set -e" and script[3] == "ipset add s 10.0.0.10" and len(script) == 7
    assert script[5].startswith("iptables -I INPUT  -m set")
    plan = bl.enforcement_plan(bl.structured_rules(cands, F.current_timestamp()), F.current_timestamp()).first()
    assert (plan.ips, plan.domains) == (3, 2)
    rules = bl.structured_rules(cands, F.current_timestamp()).collect()
    assert len(rules) == 6 and all(len(r.description) == 200 for r in rules)
    report = bl.block_report(cands, bl.ip_blocklist(cands), bl.domain_blocklist(cands)).first()
    assert (report.status, report.total_blocked, report.ips_blocked, report.domains_blocked) == \
        ("success", 6, 2, 2)
    assert [(e.name, e["count"]) for e in report.by_severity] == [("critical", 4), ("high", 2)]


def test_missing_flag_column_fails(spark, scratch):
    df = scored(spark, [("otx", "10.0.0.1", "high", "high", True)]).drop("block_recommended")
    with pytest.raises(bl.MissingFlagColumn):
        bl.block_candidates(df)
    assert blocklist_run(spark, df, scratch, AS_OF).first().status == "failed"


def test_nothing_flagged_writes_nothing(spark, scratch):
    df = scored(spark, [("otx", "10.0.0.1", "low", "low", False)])
    out = os.path.join(scratch, "lists")
    report = blocklist_run(spark, df, out, AS_OF).first()
    assert report.status == "no_action" and report.total_blocked == 0 and report.by_source == []
    assert not os.path.exists(out)


def test_update_writes_ordered_files(spark, scratch):
    df = scored(spark, [("otx", ip, "high", "high", True) for ip in ["10.0.0.2", "10.0.0.10", "10.0.0.1"]])
    out = os.path.join(scratch, "lists")
    assert blocklist_run(spark, df, out, AS_OF, single_file=True).first().status == "success"
    text = "".join(
        open(os.path.join(out, "block_ips", f)).read()
        for f in sorted(os.listdir(os.path.join(out, "block_ips"))) if f.startswith("part-")
    ).splitlines()
    assert text[0].startswith("# Threat block list") and text[1] == "# Total: 3 IPs" and text[2] == ""
    assert text[3:] == ["10.0.0.1", "10.0.0.10", "10.0.0.2"]
    assert blocklist_run(spark, df, os.path.join(scratch, "dry"), AS_OF, dry_run=True).first().status == "dry_run"
    assert not os.path.exists(os.path.join(scratch, "dry"))


def test_each_job_writes_its_file(spark, sf001, scratch):
    def lines(name):
        return [r.value for r in spark.read.text(os.path.join(scratch, name)).collect() if r.value]

    ips = {r.ip for r in jobs.ip_blocklist(spark, sf001, out_dir=scratch).collect()}
    domains = {r.domain for r in jobs.domain_blocklist(spark, sf001, out_dir=scratch).collect()}
    assert {v for v in lines("block_ips") if v[0] != "#"} == ips
    assert {v for v in lines("block_domains") if v[0] != "#"} == domains
    for job, name in ((jobs.ipset_rules, "ipset_rules.sh"), (jobs.hosts_rules, "hosts_block")):
        assert {r.text for r in job(spark, sf001, out_dir=scratch).collect()} - {""} <= set(lines(name))
    n = jobs.structured_rules(spark, sf001, out_dir=scratch).count()
    header, rules = read_rules_document(spark, os.path.join(scratch, "firewall_rules"))
    assert header.first().total_rules == rules.count() == n
    report = jobs.block_report(spark, sf001, out_dir=scratch).first()
    assert spark.read.json(os.path.join(scratch, "block_report")).first().total_blocked == report.total_blocked == n


def test_rules_document_round_trip_and_dry_run(spark, scratch):
    df = scored(spark, [("otx", v, "high", "high", True) for v in ["10.0.0.1", "10.0.0.1", "a.example.com",
                                                                    "CVE-2031-1"]])
    out = os.path.join(scratch, "lists")
    blocklist_run(spark, df, out, AS_OF)
    header, rules = read_rules_document(spark, os.path.join(out, "firewall_rules"))
    head = header.first()
    assert (head.total_rules, head.ips_blocked, head.domains_blocked) == (4, 1, 1)
    assert rules.count() == 4 and rules.filter(F.col("description").isNull()).count() == 0
    log = os.path.join(scratch, "apply-log")
    plan = enforcement_dry_run(spark, os.path.join(out, "firewall_rules"), AS_OF, log).first()
    assert (plan.status, plan.ips, plan.domains) == ("dry_run", 2, 1)
    line = json.loads(spark.read.text(log).first().value)
    assert (line["status"], line["ips"], line["backend"]) == ("dry_run", 2, "dry_run")


def test_single_object_documents(spark, scratch):
    # A made-up rules document and run history in the one-object / one-array shapes.
    doc = {"generated_at": "2031-06-01T00:00:00+00:00", "total_rules": 2, "ips_blocked": 1,
           "domains_blocked": 0, "rules": [{"indicator_value": "10.0.0.1", "action": "block"},
                                           {"indicator_value": "CVE-1", "action": "block"}]}
    runs = [{"status": "success", "run_start": "2031-06-01T00:00:00", "sources_run": ["otx"], "errors": []},
            {"status": "failed", "run_start": "2031-06-02T00:00:00", "sources_run": [], "errors": []}]
    os.makedirs(os.path.join(scratch, "docs"))
    with open(os.path.join(scratch, "docs", "rules.json"), "w") as f:
        json.dump(doc, f, indent=2)
    with open(os.path.join(scratch, "runs.json"), "w") as f:
        json.dump(runs, f, indent=2)
    header, rules = read_rules_document(spark, os.path.join(scratch, "docs"))
    assert header.first().total_rules == 2 and rules.count() == 2
    history = read_run_history_document(spark, os.path.join(scratch, "runs.json")).orderBy("ledger_seq").collect()
    assert [r.status for r in history] == ["success", "failed"]


def test_rules_come_back_from_one_json_document(spark, scratch, many_small_tasks):
    # Made-up values with everything that JSON has to escape, and line ends that aren't escaped.
    values = ['10.0.0.1', '10.0.0.1', 'a"b\\c.example', "line\nbreak\r\n", " sp ace\t", "ünï\u2028code", "],[{", None]
    df = scored(spark, [("otx", v, "high", "high", True) for v in values]).repartition(5)
    rules = bl.structured_rules(bl.block_candidates(df), F.lit("2031-06-01 00:00:00").cast("timestamp")).cache()
    write_rules(spark, rules, 1, 0, rules.count(), scratch, AS_OF)
    path = os.path.join(scratch, "firewall_rules")
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    document = json.loads("".join(open(os.path.join(path, f), newline="").read() for f in files))
    assert len(files) > 1 and document["total_rules"] == len(document["rules"]) == rules.count()
    back = read_rules_document(spark, path)[1].select(*bl.RULE_COLUMNS)
    key = lambda r: tuple(r)[:-1]
    assert Counter(map(key, back.collect())) == Counter(map(key, rules.collect()))
    write_rules(spark, rules.limit(0), 0, 0, 0, scratch, AS_OF)
    assert read_rules_document(spark, path)[1].count() == 0
    with pytest.raises(Exception):
        read_rules_document(spark, os.path.join(scratch, "none"))


def test_stored_documents_equal_their_tables(spark, sf001, scratch):
    rules = jobs.structured_rules(spark, sf001)
    text = lambda df: Counter(str(tuple(r)) for r in df.collect())
    assert text(jobs.json_document_scan(spark, sf001)) == text(rules)
    ledger = read_table(spark, sf001, "run_ledger")
    assert text(jobs.run_history_scan(spark, sf001)) == text(ledger)
    assert jobs.run_history_scan(spark, sf001, os.path.join(scratch, "none")).count() == 0
