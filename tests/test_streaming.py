"""The streaming run on made-up messages: routing, rejects, alerts, restarts."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.jobs import feeds, streams
from ioclake.jobs.models import trained_models_dir
from ioclake.ml.forest import score_threats
from ioclake.ml.store import ModelMissing, load_latest
from ioclake.sources.feeds import flat_schema, read_feed
from ioclake.sources.store import read_stored
from ioclake.streaming import messages as msg
from ioclake.streaming.publish import feed_messages
from ioclake.streaming.run import StreamPaths, chunk_run_ids, stream_threat_run
from ioclake.streaming.source import file_messages, merged_ranges


def critical_abuse(ip: str) -> str:
    # A made-up IP-reputation record.
    return json.dumps({"ip_address": ip, "confidence_score": "95", "country_code": "NL",
                       "total_reports": 3, "isp": "Example ISP", "last_reported_at": "2031-05-01T00:00:00Z"})


def land(spark, folder, rows):
    df = spark.createDataFrame(
        [(t, p, o, None, v, datetime(2031, 5, 1, 0, 0, o % 60)) for t, p, o, v in rows],
        schemas.FEED_MESSAGES,
    )
    df.coalesce(1).write.mode("append").parquet(folder)


def test_routing_rejects_alerts_and_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    critical = critical_abuse("192.0.2.1")
    medium = json.dumps({"indicator": "a.example.com", "indicator_type": "domain", "pulse_id": "p",
                         "tags": "", "pulse_modified": "2031-05-01T00:00:00"})
    land(spark, landing, [
        ("threat.raw.abuseipdb", 0, 1, critical),
        ("threat.raw.abuseipdb", 0, 2, critical),
        ("threat.raw.abuseipdb", 0, 2, critical),
        ("threat.raw.otx", 0, 3, medium),
        ("threat.raw.nvd", 0, 4, '{"cve_id": "CVE-2031-1", "cvss_score": NaN, "cvss_sev'),
        ("threat.raw.other", 0, 5, critical),
    ])
    out = os.path.join(scratch, "stream")
    paths = stream_threat_run(spark, file_messages(spark, landing), out, run_once=True, batch_size=1)
    history = read_stored(spark, paths.history)
    assert history.count() == 3
    assert history.select("run_id").distinct().count() == 3
    assert spark.read.parquet(paths.alerts).count() == 2
    assert spark.read.parquet(paths.rejects).count() == 1
    fan = spark.read.parquet(paths.fanout)
    assert Counter(r.topic for r in fan.collect()) == {"threat.normalized": 3, msg.DEFAULT_LIVE_TOPIC: 3}
    alert_lines = spark.read.text(paths.alert_log).collect()
    assert all(json.loads(r.value)["severity"] == "critical" for r in alert_lines)

    # A restart with nothing new adds nothing; new messages are processed once.
    stream_threat_run(spark, file_messages(spark, landing), out, run_once=True, batch_size=1)
    assert read_stored(spark, paths.history).count() == 3
    land(spark, landing, [("threat.raw.abuseipdb", 1, 1, critical_abuse("192.0.2.2"))])
    stream_threat_run(spark, file_messages(spark, landing), out, run_once=True, batch_size=1)
    assert read_stored(spark, paths.history).count() == 4
    assert spark.read.parquet(paths.alerts).count() == 3


def test_nan_score_counts_as_null(spark):
    rows = [("threat.raw.nvd", 0, 1, json.dumps({"cve_id": "CVE-1", "cvss_score": "NaN",
                                                  "cvss_severity": None}).replace('"NaN"', "NaN"))]
    df = spark.createDataFrame(
        [(t, p, o, None, v, datetime(2031, 5, 1)) for t, p, o, v in rows], schemas.FEED_MESSAGES
    )
    row = msg.stream_normalize(df).first()
    assert row.severity_score is None and row.severity == "info" and row.description == \
        "No description available"


def test_stream_normalisation_equals_batch(spark, sf001):
    published = streams.stream_publish(spark, sf001)
    as_msgs = published.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        "msg_key", "value", F.current_timestamp().alias("msg_time"),
    )
    ts = F.to_timestamp(F.lit("2031-06-01T00:00:00Z"))
    streamed = msg.stream_normalize(as_msgs, ts).select(*schemas.UNIFIED_COLUMNS)
    batch = feeds.union_feeds(spark, sf001, as_of="2031-06-01T00:00:00Z").select(*schemas.UNIFIED_COLUMNS)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def test_messages_are_published_to_a_folder_per_topic(spark, sf001, scratch):
    topics = os.path.join(scratch, "topics")
    published = streams.stream_publish(spark, sf001, out_dir=topics)
    assert published.columns == ["topic", "msg_key", "value"]
    folders = {name for name in os.listdir(topics) if name.startswith("topic=")}
    assert folders == {f"topic={topic}" for topic in msg.RAW_TOPICS.values()}


def test_published_messages_round_trip(spark, sf001):
    flat = read_feed(spark, sf001, "nvd").flat()
    published = feed_messages(flat, "nvd", key_column="cve_id")
    decoded = published.select(F.from_json("value", flat_schema("nvd")).alias("r")).select("r.*")
    cols = [n for n, _ in schemas.NVD_FLAT_FIELDS]
    assert Counter(map(tuple, decoded.collect())) == Counter(map(tuple, flat.select(*cols).collect()))
    assert published.filter(F.col("msg_key").isNull()).count() == 0


def test_paths_are_separate_folders(scratch):
    paths = StreamPaths(scratch)
    assert len({paths.history, paths.alerts, paths.rejects, paths.fanout, paths.checkpoint}) == 5


def test_store_batches_hold_at_most_batch_size_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, [("threat.raw.abuseipdb", p, o, critical_abuse(f"192.0.2.{o}"))
                          for p in (0, 1) for o in range(7)])
    paths = stream_threat_run(spark, file_messages(spark, landing), os.path.join(scratch, "s"),
                              run_once=True, batch_size=3, outputs={"store"})
    sizes = Counter(r.run_id for r in read_stored(spark, paths.history).collect())
    assert sum(sizes.values()) == 14 and max(sizes.values()) <= 3 and len(sizes) == 6
    snapshot_json = spark.read.json(paths.snapshots_json)
    assert snapshot_json.count() == 14


def test_chunks_need_no_sort_of_a_whole_partition(spark):
    rows = spark.range(10).selectExpr("'threat.raw.otx' AS topic", "0 AS partition", "id AS offset")
    chunks = chunk_run_ids(rows, 1, 4)
    assert "Window" not in chunks._jdf.queryExecution().toString()
    assert sorted(Counter(r.run_id for r in chunks.collect()).items()) == [
        (f"stream_0000000001_otx_p0_c{i:019d}", n) for i, n in enumerate((4, 4, 2))
    ]


def test_ranges_grow_together():
    seen, starts, ends = set(), np.zeros(0, int), np.zeros(0, int)
    for offsets in ([5], [7, 3], [4], [0, 9], [6, 8], [1, 2]):
        seen |= set(offsets)
        starts, ends = merged_ranges(starts, ends, np.array(offsets))
        assert {o for a, b in zip(starts, ends) for o in range(a, b + 1)} == seen
        assert (starts[1:] > ends[:-1] + 1).all()
    assert (starts.tolist(), ends.tolist()) == ([0], [9])


def test_repeats_are_dropped_and_late_messages_kept_over_restarts(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    landed = [range(0, 50, 2), [*range(0, 50, 2), 1, 3, 3, 150_000], [*range(50), 150_000, 150_001, 149_999]]
    for round_, offsets in enumerate(landed):
        land(spark, landing, [("threat.raw.otx", 0, o, f"{{\"n\": {o}}}") for o in offsets])
        paths = stream_threat_run(spark, file_messages(spark, landing), out, run_once=True, outputs={"source"})
        got = Counter(r.offset for r in spark.read.parquet(paths.source).collect())
        assert got == Counter(set().union(*landed[: round_ + 1]))
    rows = spark.read.parquet(paths.source).where("offset = 1").collect()
    assert [(r.value, r.msg_key, r.msg_time) for r in rows] == [('{"n": 1}', None, datetime(2031, 5, 1, 0, 0, 1))]


@pytest.fixture(scope="module")
def models_dir(spark, sf001) -> str:
    return trained_models_dir(spark, sf001)


def test_stream_scores_equal_batch_scores_over_a_restart(spark, sf001, scratch, models_dir):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    source = streams.stream_source(spark, sf001)
    parts = [source.where("offset % 3 != 0"), source.where("offset % 3 = 0 or offset % 7 = 0")]
    for part in parts:  # the second brings some messages again
        part.select(*schemas.FEED_MESSAGES.fieldNames()).write.mode("append").parquet(landing)
        paths = stream_threat_run(spark, file_messages(spark, landing), out, run_once=True, outputs=set(), models_dir=models_dir)
    scored = spark.read.parquet(paths.scored)
    expected = score_threats(load_latest(spark, models_dir), msg.stream_normalize(source), tuple(msg.MESSAGE_KEY))
    columns = [c for c in expected.columns if c != "pipeline_timestamp"]
    assert Counter(map(tuple, scored.select(*columns).collect())) == Counter(map(tuple, expected.select(*columns).collect()))
    alerts = spark.read.parquet(paths.predicted_alerts)
    severe = scored.where("predicted_severity in ('critical', 'high')")
    key = lambda rows, *names: Counter(map(tuple, rows.select(*names).collect()))
    assert key(alerts, "source_topic", "source_partition", "source_offset") == key(severe, *msg.MESSAGE_KEY)
    assert {r.topic for r in alerts.collect()} == {"threat.alerts"}
    assert all(json.loads(r.value)["predicted_severity"] in ("critical", "high") for r in alerts.collect())


def test_scoring_a_stream_needs_a_saved_model(spark, sf001, scratch):
    with pytest.raises(ModelMissing):
        streams.stream_scoring_run(spark, sf001, models_dir=os.path.join(scratch, "none"))
