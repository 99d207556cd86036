"""Column functions and the distributed row numbering, on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from ioclake.functions.ordering import number_rows
from ioclake.functions.text import indicator_kind, strip_edges
from ioclake.functions.times import parse_feed_time, parse_iso_utc, utc_seconds_text


def test_feed_times(spark):
    texts = ["2031-03-09T09:43:11.598Z", "2031-03-09T04:51:45+05:30", "2031-03-09T04:51:45",
             "1930013250", "", None, "2031-03-09", "2031-03-09 04:51:45", "soon", "2031-02-30T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_time(F.col("t"))).collect()]
    assert got[0] == datetime(2031, 3, 9, 9, 43, 11, 598000)
    assert got[1] == datetime(2031, 3, 8, 23, 21, 45)
    assert got[2] == datetime(2031, 3, 9, 4, 51, 45)
    assert got[3] == datetime.fromtimestamp(1930013250)
    assert got[4:] == [None] * 6


def test_iso_only_rejects_epoch(spark):
    df = spark.createDataFrame([("1930013250",)], "t string")
    assert df.select(parse_iso_utc(F.col("t"))).first()[0] is None


def test_utc_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2031-03-09T23:30:00Z",)], "t string")
        assert df.select(F.substring(utc_seconds_text(parse_iso_utc(F.col("t"))), 1, 16)).first()[0] == \
            "2031-03-09 23:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_indicator_kinds(spark):
    values = {
        " 192.0.2.1\t": "ip", "999.1.1.1": "ip", "a.example.com": "domain", "2001:db8::1": "other",
        "CVE-2024-1": "other", "http://example.com/": "other", "a_b.example.com": "other",
        "bücher.example": "other", "\r\nexample.org\n": "domain", None: "other",
    }
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", indicator_kind(strip_edges(F.col("v")))).collect())
    assert got == values


def test_number_rows_matches_sorted_order(spark):
    random.seed(7)
    rows = [(random.choice([None, 1.5, 2.0, 3.25]), f"v{random.randint(0, 50)}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "score double, value string, id int").repartition(7)
    numbered = number_rows(df, [F.desc_nulls_last("score"), F.asc("value"), F.asc("id")], "n", partitions=5)
    got = [(r.score, r.value, r.id) for r in numbered.orderBy("n").collect()]
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1], r[2]))
    assert got == want
    assert [r.n for r in numbered.orderBy("n").collect()] == list(range(1, 401))
