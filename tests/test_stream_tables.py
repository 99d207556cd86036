"""Current threats and incidents of a stream against plain restatements over all its messages."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.jobs import streams
from ioclake.session import folder_names
from ioclake.streaming import messages as msg
from ioclake.streaming import tables
from ioclake.streaming.run import stream_threat_run
from ioclake.streaming.source import file_messages

KEPT = [c for c in schemas.UNIFIED_COLUMNS if c != "pipeline_timestamp"]


def once(spark, folder):
    """Unified rows of a folder's messages, each message once."""
    messages = spark.read.parquet(os.path.join(folder, "feed_messages.parquet")).dropDuplicates(msg.MESSAGE_KEY)
    return msg.stream_normalize(messages, also=("msg_time",)).collect()


def plain_threats(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.source, r.indicator_value].append(r)
    found = {}
    for key, group in groups.items():
        newest = max(group, key=lambda r: (r.msg_time, r.partition, r.offset))
        found[key] = (*(newest[c] for c in KEPT), min(r.msg_time for r in group), newest.msg_time, len(group))
    return found


def plain_incidents(rows, gap):
    groups = defaultdict(list)
    for r in rows:
        if r.severity in ("critical", "high"):
            groups[r.indicator_value].append(r)
    found = set()
    for value, group in groups.items():
        group.sort(key=lambda r: r.msg_time)
        parts = [[group[0]]]
        for r in group[1:]:
            if r.msg_time - parts[-1][-1].msg_time > gap:
                parts.append([])
            parts[-1].append(r)
        for part in parts:
            scores = [r.severity_score for r in part if r.severity_score is not None]
            found.add((value, part[0].msg_time, part[-1].msg_time, len(part), sum(r.severity == "critical" for r in part),
                       tuple(sorted({r.source for r in part})), max(scores, default=None)))
    return found


def as_set(incidents):
    rows = [(*r[:5], tuple(r.sources), r.max_score) for r in incidents.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_tables_equal_a_look_at_all_messages(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    rows = once(spark, tables_dir)
    current = streams.stream_latest_threats(spark, tables_dir)
    found = {(r.source, r.indicator_value): tuple(r[c] for c in [*KEPT, "first_reported", "last_reported", "messages"]) for r in current.collect()}
    assert found == plain_threats(rows) and current.count() == len(found)
    assert sum(r[-1] for r in found.values()) == len(rows)
    gap = timedelta(hours=24)
    assert as_set(streams.stream_incidents(spark, tables_dir, gap)) == plain_incidents(rows, gap)


def test_batches_in_any_order_and_repeated_give_the_same_tables(spark, sf001, scratch):
    messages = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).dropDuplicates(msg.MESSAGE_KEY)
    normalized = msg.stream_normalize(messages, also=("msg_time",))
    rows, gap = normalized.collect(), timedelta(hours=3)
    threats, incidents = os.path.join(scratch, "threats"), os.path.join(scratch, "incidents")
    for batch_id in (0, 1, 1, 3, 4, 4, 6):  # batches without rows leave no trace; two are tried again
        part = normalized.where(F.pmod(F.xxhash64("topic", "offset"), F.lit(5)) == [0, 1, None, 2, 3, None, 4][batch_id])
        tables.add_batch(tables.threat_summaries(part), batch_id, threats, tables.THREAT_SUMMARY, tables.merge_threats, merge_every=2)
        tables.add_batch(tables.alert_incidents(part, gap), batch_id, incidents, tables.INCIDENTS,
                         partial(tables.merge_incidents, gap=gap), merge_every=2)
    assert sorted(folder_names(spark, os.path.join(threats, "merged"))) == ["0", "1"]
    found = {(r.source, r.indicator_value): r.messages for r in tables.current_threats(spark, threats).collect()}
    assert found == {key: row[-1] for key, row in plain_threats(rows).items()}
    assert as_set(tables.incidents(spark, incidents, gap)) == plain_incidents(rows, gap)


def test_a_late_alert_joins_two_incidents_after_a_restart(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    value = '{"ip_address": "192.0.2.1", "confidence_score": "95"}'  # a made-up report
    wanted = [(2, [1, 1]), (1, [3])]
    for (expected, alerts), days in zip(wanted, ([1, 3], [2, 2])):
        rows = [("threat.raw.abuseipdb", 0, day, None, value, datetime(2031, 5, day)) for day in days]
        spark.createDataFrame(rows, schemas.FEED_MESSAGES).coalesce(1).write.mode("append").parquet(landing)
        paths = stream_threat_run(spark, file_messages(spark, landing), out, run_once=True, outputs={"incidents", "current_threats"})
        found = tables.incidents(spark, paths.incidents).collect()
        assert len(found) == expected and [r.alerts for r in found] == alerts
        current = tables.current_threats(spark, paths.current_threats).first()
        assert (current.last_reported, current.messages) == (datetime(2031, 5, 3), sum(alerts))


def test_tables_of_a_stream_without_messages_are_empty(spark, scratch):
    assert tables.current_threats(spark, scratch).count() == tables.incidents(spark, scratch).count() == 0
