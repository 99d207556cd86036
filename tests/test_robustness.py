"""Inputs that differ from tidy tables: late messages, folders, damaged feeds, odd values.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.functions.jsonlines import text_is_json_object
from ioclake.functions.times import iso_utc_text, parse_feed_time
from ioclake.jobs import blocklists, feeds, store, streams
from ioclake.operators.blocklists import MissingFlagColumn
from ioclake.streaming import messages as msg
from ioclake.streaming.run import stream_threat_run
from ioclake.streaming.source import file_messages


def message(offset: int, day: datetime, value: str = '{"indicator": "a.test"}') -> tuple:
    return ("threat.raw.otx", 0, offset, None, value, day)


def test_old_unseen_message_is_kept_and_a_repeat_is_not(spark, scratch):
    """The third micro-batch brings a message two months older than the newest one."""
    landed = os.path.join(scratch, "messages")
    new, old = datetime(2031, 5, 30, tzinfo=timezone.utc), datetime(2031, 3, 30, tzinfo=timezone.utc)
    for n, rows in enumerate(([message(1, new)], [message(2, new)], [message(3, old), message(1, new)])):
        part = os.path.join(scratch, f"part-{n}")
        spark.createDataFrame(rows, schemas.FEED_MESSAGES).coalesce(1).write.parquet(part)
        os.makedirs(landed, exist_ok=True)
        file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        shutil.copy(os.path.join(part, file), os.path.join(landed, f"{n}.parquet"))
        os.utime(os.path.join(landed, f"{n}.parquet"), (1_000_000_000 + n, 1_000_000_000 + n))
    paths = stream_threat_run(spark, file_messages(spark, landed, files_per_trigger=1), os.path.join(scratch, "out"),
                              run_once=True, outputs={"source"})
    assert sorted(r["offset"] for r in spark.read.parquet(paths.source).collect()) == [1, 2, 3]


def test_message_table_may_be_a_folder_of_files(spark, sf001, scratch):
    table = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet"))
    table.repartition(3).write.parquet(os.path.join(scratch, "feed_messages.parquet"))
    assert streams.stream_source(spark, scratch).count() == streams.stream_source(spark, sf001).count() > 0


def test_damaged_later_file_fails_only_its_feed(spark, sf001, scratch):
    for table in ("abuse_pages", "vt_lookups", "watchlist", "cve_items", "threat_history", "run_ledger"):
        shutil.copy(os.path.join(sf001, f"{table}.parquet"), scratch)
    damaged = os.path.join(scratch, "otx_pages.parquet")
    os.makedirs(damaged)
    shutil.copy(os.path.join(sf001, "otx_pages.parquet"), os.path.join(damaged, "a.parquet"))
    with open(os.path.join(damaged, "b.parquet"), "w") as file:
        file.write("not a table")
    sources = {r["source"] for r in feeds.union_feeds(spark, scratch).select("source").distinct().collect()}
    assert sources == {"abuseipdb", "virustotal", "nvd"}
    stored = store.batch_threat_run(spark, scratch, out_dir=os.path.join(scratch, "out"))
    assert {r["source"] for r in stored.select("source").distinct().collect()} == sources


@pytest.mark.parametrize("text, good", [
    ('{"a": 1}]', False), ('{"a": 1}] trailing words', False), ('{"a": 1}],[{"b": 2}', False), ('{"a": 1}}', False),
    ('{"a": 1}, "b": {"c": 2}', False), ('{"a": 1},{"b": 2}]', False), ('{"a": 1}} words', False), ('null', False), (' {"a": "]}"} ', True),
    ('{"a": 1}', True), (' {"a": [1, {"b": null}]} ', True), ('{}', True), ('{"a": 1} junk', False),
    ('{"a": 1}{"b": 2}', False), ('{"a": 1},{"b": 2}', False), ("{'a': 1}", False), ('[1]', False), ('{"a": 1', False), ("", False),
])
def test_only_a_lone_json_object_counts(spark, text, good):
    assert spark.createDataFrame([(text,)], "t string").select(text_is_json_object(F.col("t"))).first()[0] is good


def test_whole_numbers_with_a_fraction_are_read(spark):
    value = '{"ip_address": "198.18.0.1", "confidence_score": 95.0, "total_reports": "7.0"}'
    row = ("threat.raw.abuseipdb", 0, 1, None, value, datetime(2031, 5, 30))
    found = msg.stream_normalize(spark.createDataFrame([row], schemas.FEED_MESSAGES)).first()
    assert (found["severity_score"] > 0, found["severity"] != "info") == (True, True)


def test_long_digit_times_and_skipped_hours(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["001700000000", "170000000000", "99999999999999999999", "2031-03-09T02:30:00.25Z", "1969-12-31T23:59:59.5Z"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in df.select(iso_utc_text(parse_feed_time(F.col("t")))).collect()] == [
            "2023-11-14T22:13:20.000000+00:00", "7357-01-31T14:13:20.000000+00:00", None,
            "2031-03-09T02:30:00.250000+00:00", "1969-12-31T23:59:59.500000+00:00",
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_missing_flag_column_is_noticed_in_a_tables_folder(spark, sf001, scratch):
    scored = spark.read.parquet(os.path.join(sf001, "scored_threats.parquet")).drop("block_recommended")
    scored.write.parquet(os.path.join(scratch, "scored_threats.parquet"))
    with pytest.raises(MissingFlagColumn):
        blocklists.block_candidates(spark, scratch)
    assert blocklists.block_report(spark, scratch).first()["status"] == "failed"
    assert blocklists.blocklist_run(spark, scratch).first()["status"] == "failed"
