"""Dedup and ranking against brute-force Python on random small made-up inputs."""

from __future__ import annotations

from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.functions.times import parse_feed_time
from ioclake.operators import dedup

ROW = st.tuples(
    st.sampled_from(["otx", "nvd", "abuseipdb"]),
    st.sampled_from(["a", "A", "b", " a", None]),
    st.integers(min_value=0, max_value=4),
    st.integers(min_value=0, max_value=3),
    st.sampled_from(["ip", "domain", "unknown"]),
    st.one_of(st.none(), st.sampled_from([0.0, 4.5, 9.1, 10.0, float("nan")])),
)


def frame(spark, rows):
    return spark.createDataFrame(
        [(f"r{i}", src, itype, value, "x", "low", score, "", "", "", None, None, None, seq, pos)
         for i, (src, value, seq, pos, itype, score) in enumerate(rows)],
        schemas.BATCH_UNIFIED,
    )


def brute_dedup(rows):
    best = {}
    for i, (src, value, seq, pos, itype, score) in enumerate(rows):
        key = (src, value)
        order = (seq, pos, itype)
        if key not in best or order < best[key][0]:
            best[key] = (order, i)
    return sorted(f"r{i}" for _, i in best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=30, unique_by=lambda r: (r[0], r[2], r[3], r[4])))
def test_dedup_matches_brute_force(spark, rows):
    got = sorted(r.record_id for r in dedup.dedup_indicators(frame(spark, rows).repartition(3)).collect())
    assert got == brute_dedup(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1])))
def test_rank_matches_brute_force(spark, rows):
    ranked = dedup.rank_by_score(frame(spark, rows))
    got = [r.record_id for r in ranked.orderBy("rank").collect()]

    def key(item):
        i, (src, value, seq, pos, _, score) = item
        missing = score is None or score != score
        return (missing, -(score or 0) if not missing else 0, src, value is None, value or "", seq, pos)

    want = [f"r{i}" for i, _ in sorted(enumerate(rows), key=key)]
    assert got == want
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, len(rows) + 1))


TIMES = st.builds(
    lambda y, mo, d, h, mi, s, frac, off: (
        f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}" + frac + off
    ),
    st.integers(1990, 2040), st.integers(1, 12), st.integers(1, 28), st.integers(0, 23),
    st.integers(0, 59), st.integers(0, 59),
    st.sampled_from(["", ".5", ".123", ".123456"]),
    st.sampled_from(["", "Z", "+00:00", "+05:30", "-08:00"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(TIMES, st.integers(0, 4_000_000_000).map(str)), min_size=1, max_size=40))
def test_feed_times_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_time(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        if text.isdigit():
            want = datetime.fromtimestamp(int(text), tz=timezone.utc)
        else:
            parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
            want = parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
        # Spark hands back naive local wall time; astimezone reads it as local time.
        assert value.astimezone(timezone.utc) == want.astimezone(timezone.utc)
