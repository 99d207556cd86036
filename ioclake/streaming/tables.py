"""Tables that a stream keeps up to date: the current threats, and incidents of repeated alerts.

Every micro-batch is first reduced to one summary per key and added to the table
as a batch of its own. Summaries can be merged in any order and grouping, so
late messages need no special care. From time to time all summaries are merged
into one per key. Adding a batch again, after a failure, changes nothing.

Layout of a table's folder: ``merged/<0 or 1>/upto=<batch>`` holds the merged
summaries up to a batch, written in turns so that one of the two is always whole;
``added/<batch>`` holds those of the batches after it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ioclake import schemas
from ioclake.functions.scores import no_nan
from ioclake.session import folder_names, path_exists
from ioclake.streaming.messages import ALERT_SEVERITIES

MERGE_EVERY = 50
DEFAULT_GAP = timedelta(hours=24)

THREAT_KEY = ["source", "indicator_value"]
_UNIFIED_DDL = ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in schemas.UNIFIED_FIELDS)
CURRENT_THREATS = f"{_UNIFIED_DDL}, first_reported timestamp, last_reported timestamp, messages bigint"
THREAT_SUMMARY = f"{CURRENT_THREATS}, partition int, offset bigint"
INCIDENTS = (
    "indicator_value string, started timestamp, ended timestamp, alerts bigint, critical bigint, "
    "sources array<string>, max_score double"
)


def _merged(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last merged batch and the folder of its merged summaries; -1 and None before the first."""
    found = [(-1, None)]
    for side in ("0", "1"):
        folder = os.path.join(path, "merged", side)
        if path_exists(spark, os.path.join(folder, "_SUCCESS")):
            found += [(int(name.partition("=")[2]), os.path.join(folder, name))
                      for name in folder_names(spark, folder) if name.startswith("upto=")]
    return max(found, key=lambda f: f[0])


def summaries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All summaries of a table, several for a key that came in several batches."""
    upto, merged = _merged(spark, path)
    added = os.path.join(path, "added", str(upto))
    folders = [folder for folder in (merged, added) if folder and path_exists(spark, folder)]
    columns = StructType.fromDDL(schema).fieldNames()
    parts = [spark.read.schema(schema).parquet(folder).select(*columns) for folder in folders]
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def add_batch(rows: DataFrame, batch_id: int, path: str, schema: str,
              merge: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY) -> None:
    """Add a batch's summaries to a table, replacing those of an earlier attempt at the same batch."""
    spark = rows.sparkSession
    upto, merged = _merged(spark, path)
    if batch_id <= upto:
        return  # merged before the batch was tried again
    rows.write.mode("overwrite").parquet(os.path.join(path, "added", str(upto), f"batch={batch_id}"))
    if batch_id - upto >= merge_every:
        side = "1" if merged and os.path.basename(os.path.dirname(merged)) == "0" else "0"
        (
            merge(summaries(spark, path, schema)).withColumn("upto", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("upto")
            .parquet(os.path.join(path, "merged", side))
        )


# ------------------------------------------------------------ current threats

def threat_summaries(normalized: DataFrame) -> DataFrame:
    """Unified rows with their ``msg_time`` as one summary per feed and indicator."""
    at = F.col("msg_time")
    return merge_threats(normalized.select(
        *schemas.UNIFIED_COLUMNS, at.alias("first_reported"), at.alias("last_reported"),
        F.lit(1).cast("long").alias("messages"), "partition", "offset",
    ))


def merge_threats(rows: DataFrame) -> DataFrame:
    """One summary per feed and indicator: the newest message's row, first and last time, messages.

    Of messages with one time, that of the larger partition, then offset, is the newest.
    """
    newest = ["last_reported", "partition", "offset"]
    others = [c for c in schemas.UNIFIED_COLUMNS if c not in THREAT_KEY]
    merged = rows.groupBy(*THREAT_KEY).agg(
        F.max(F.struct(*newest, *others)).alias("row"),
        F.min("first_reported").alias("first_reported"), F.sum("messages").alias("messages"),
    )
    return merged.select(*THREAT_KEY, "row.*", "first_reported", "messages").select(
        *schemas.UNIFIED_COLUMNS, "first_reported", "last_reported", "messages", "partition", "offset"
    )


def current_threats(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every feed and indicator, with first and last report and number of messages."""
    return merge_threats(summaries(spark, path, THREAT_SUMMARY)).drop("partition", "offset")


# ------------------------------------------------------------------ incidents

def alert_incidents(normalized: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """The incidents among unified rows with their ``msg_time``; only critical and high ones raise alerts."""
    at = F.col("msg_time")
    return merge_incidents(normalized.where(F.col("severity").isin(*ALERT_SEVERITIES)).select(
        "indicator_value", at.alias("started"), at.alias("ended"), F.lit(1).cast("long").alias("alerts"),
        (F.col("severity") == "critical").cast("long").alias("critical"), F.array("source").alias("sources"),
        no_nan(F.col("severity_score")).alias("max_score"),
    ), gap)


def _combined(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("indicator_value", *keys).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("alerts").alias("alerts"), F.sum("critical").alias("critical"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"),
        F.max("max_score").alias("max_score"),
    )


def merge_incidents(rows: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Join the incidents of an indicator that lie at most ``gap`` apart.

    Those that start within one stretch of ``gap`` belong together in any case
    and are combined first, so an indicator with very many alerts reaches the
    window as few rows.
    """
    micros = gap // timedelta(microseconds=1)
    stretch = F.floor(F.unix_micros("started") / F.lit(micros + 1).cast("decimal(20,0)"))
    few = _combined(rows.withColumn("stretch", stretch), "stretch")
    order = Window.partitionBy("indicator_value").orderBy("started", "stretch")
    before = F.max(F.unix_micros("ended")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.unix_micros("started") - before > micros).cast("int"), F.lit(0))
    numbered = few.withColumn("apart", apart).withColumn("number", F.sum("apart").over(order))
    return _combined(numbered, "number").drop("number")


def incidents(spark: SparkSession, path: str, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """All incidents so far; a later alert can still extend or join them."""
    return merge_incidents(summaries(spark, path, INCIDENTS), gap)
