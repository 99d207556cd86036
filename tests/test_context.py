"""Campaigns against a plain union of linked pulses, and the odd cases of the context reports."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime

import pytest

from ioclake import schemas
from ioclake.jobs import feeds
from ioclake.operators.context import alert_context, threat_campaigns


def plain_campaigns(flat, max_pulses):
    pulses_of, named = defaultdict(set), defaultdict(set)
    for row in flat:
        value = row.indicator.strip(" \t\r\n")
        if row.indicator_type != "URL":
            value = "".join(c.lower() if c.isascii() else c for c in value)
        if value and row.pulse_id:
            pulses_of[value].add(row.pulse_id)
            named[row.pulse_id].add(value)
    campaign = {pulse: {pulse} for pulse in named}
    for pulses in pulses_of.values():
        if len(pulses) <= max_pulses:
            joined = set().union(*(campaign[p] for p in pulses))
            campaign.update(dict.fromkeys(joined, joined))
    return {(p, min(c, key=str.encode), len(c), len(set().union(*(named[m] for m in c)))) for p, c in campaign.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("max_pulses", [2, 5])
def test_campaigns_are_the_linked_pulses(spark, data_root, folder, max_pulses):
    tables = os.path.join(data_root, folder)
    found = feeds.threat_campaigns(spark, tables, max_pulses).collect()
    expected = plain_campaigns(feeds.otx_flatten(spark, tables).collect(), max_pulses)
    assert len(found) == len(expected) > 0 and set(map(tuple, found)) == expected


def test_a_long_chain_is_one_campaign(spark):
    # Made-up pulses, each sharing one domain with the next.
    pulses = [(f"p{i:03d}", None, None, None, [(f"{d}.example.com", "domain", None) for d in (i, i + 1)]) for i in range(60)]
    pages = spark.createDataFrame([(1, datetime(2031, 5, 1), pulses, None)], schemas.TABLES["otx_pages"])
    assert {tuple(r)[1:] for r in threat_campaigns(pages).collect()} == {("p000", 60, 61)}
    assert threat_campaigns(pages.limit(0)).count() == 0


def test_alerts_know_only_earlier_reports(spark):
    # Made-up alerts and stored rows of two documentation addresses.
    stored = [
        ("abuseipdb", "192.0.2.1 ", "low", "r1", 1), ("abuseipdb", "192.0.2.1", "low", "r1", 1),
        ("otx", "192.0.2.1", "odd", "r2", 2), ("otx", "192.0.2.1", "critical", "r3", 3), ("otx", "192.0.2.1", "low", "r1", 2),
    ]
    names = schemas.STORED.fieldNames()
    rows = [
        tuple({"source": s, "indicator_value": v, "severity": l, "run_id": r, "pipeline_timestamp": datetime(2031, 5, d),
               "indicator_type": "ip"}.get(n) for n in names) for s, v, l, r, d in stored
    ]
    history = spark.createDataFrame(rows, schemas.STORED)
    alerts = [("192.0.2.1", "2031-05-01T00:00:00"), ("192.0.2.1", "2031-05-03T00:00:00Z"), ("192.0.2.1", "soon"), (None, "2031-05-03T00:00:00Z"),
              ("192.0.2.9", "2031-05-03T00:00:00Z")]
    lines = [(i, "alerts.jsonl", datetime(2031, 5, 9), json.dumps({"indicator_value": v, "alert_timestamp": t})) for i, (v, t) in enumerate(alerts)]
    found = alert_context(spark.createDataFrame(lines, schemas.TABLES["log_lines"]), history).orderBy("log_seq").collect()
    known = [tuple(r)[3:] for r in found]
    assert known[1] == (2, ["abuseipdb", "otx"], "low", datetime(2031, 5, 1), datetime(2031, 5, 2))
    assert [known[i] for i in (0, 2, 3, 4)] == [(0, [], None, None, None)] * 4
