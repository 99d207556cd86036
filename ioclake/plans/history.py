"""The threat history as daily runs would have stored it, from all landed responses in one plan."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.functions.times import run_id_of
from ioclake.operators.dedup import dedup_indicators
from ioclake.operators.normalize import normalize, union_unified
from ioclake.sources.feeds import FEED_TABLES, Feed

DAY = 86_400_000_000


def next_run(fetched_at: Column, run_time: str) -> Column:
    """The first daily run time, ``HH:MM`` in UTC, that isn't before a response was fetched."""
    hours, minutes = map(int, run_time.split(":"))
    offset = (hours * 60 + minutes) * 60_000_000
    since = F.unix_micros(fetched_at) - F.lit(offset)
    return F.timestamp_micros(since + F.pmod(-since, F.lit(DAY)) + F.lit(offset))


def _dated(feed: Feed, run_time: str) -> DataFrame:
    """A feed's flat rows with ``run``, the time of the run that takes their response."""
    # Flattening hands the response's sequence number on as it is, so the run travels with it.
    numbered = F.struct(next_run(F.col("fetched_at"), run_time).alias("run"), F.col("ingest_seq").alias("number"))
    pages = feed.pages.withColumn("ingest_seq", numbered)
    flat = replace(feed, tables={**feed.tables, FEED_TABLES[feed.name][0]: pages}).flat()
    return flat.withColumns({"run": F.col("ingest_seq.run"), "ingest_seq": F.col("ingest_seq.number")})


def daily_runs(spark: SparkSession, feeds: list[Feed], run_time: str = "02:00") -> DataFrame:
    """The stored rows of every daily run over its own responses, with ``run_id``.

    A run takes what was fetched after the run before it and not after itself.
    Days without responses have no run. All runs are deduplicated at once.
    """
    rows = union_unified(spark, [normalize(f.name, _dated(f, run_time), F.col("run")) for f in feeds])
    once = dedup_indicators(rows, within=("pipeline_timestamp",))
    return once.select(*schemas.UNIFIED_COLUMNS, run_id_of(F.col("pipeline_timestamp")).alias("run_id"))
