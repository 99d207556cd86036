"""Raw message streams: Kafka topics, or landed message files with the same columns.

Both give ``topic, partition, offset, msg_key, value, msg_time``. A message is
named by (topic, partition, offset). A broker delivers every offset once per
checkpoint, so its messages pass as they come. Landed files can hold a message
twice; their repeats are dropped however late they come. For that the state holds
the ranges of offsets seen, which grow together as gaps fill up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ioclake import schemas
from ioclake.streaming.messages import RAW_TOPICS

# Upper bounds on one micro-batch, so a large backlog drains in bounded batches.
FILES_PER_TRIGGER = 64
OFFSETS_PER_TRIGGER = 5_000_000
# Offsets of a partition that share one entry of the state, so a busy partition is read by many tasks.
OFFSETS_PER_STATE = 100_000


def file_messages(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER,
                  glob: str | None = None) -> DataFrame:
    """Landed message files (parquet) read as a stream from the first file on."""
    reader = spark.readStream.schema(schemas.FEED_MESSAGES).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, sources: list[str] | None = None,
                   max_offsets_per_trigger: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """The raw topics of the chosen feeds from the earliest offset (needs the Kafka connector)."""
    topics = ",".join(RAW_TOPICS[s] for s in (sources or list(RAW_TOPICS)))
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    )
    return reader.load().select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_time"),
    )


def merged_ranges(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted, separate ranges of whole numbers, with further numbers that lie in none of them."""
    starts, ends = np.sort(np.append(starts, offsets)), np.sort(np.append(ends, offsets))
    apart = starts[1:] > ends[:-1] + 1
    return starts[np.append(True, apart)], ends[np.append(apart, True)]


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages whose offset is in no range of the state, each offset once."""
    starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
    for rows in batches:
        rows = rows.drop_duplicates("offset")
        offsets = rows["offset"].to_numpy(np.int64)
        before = np.searchsorted(starts, offsets, side="right")
        new = offsets > np.append(np.iinfo(np.int64).min, ends)[before]
        if new.any():
            starts, ends = merged_ranges(starts, ends, offsets[new])
            yield rows[new].drop(columns="block")
    state.update((starts.tolist(), ends.tolist()))


def each_offset_once(messages: DataFrame) -> DataFrame:
    """A stream's messages without those whose (topic, partition, offset) came before."""
    fields = [f.name for f in schemas.FEED_MESSAGES.fields]
    # As text, times pass through pandas unchanged in any session time zone.
    text = messages.withColumn("msg_time", F.unix_micros("msg_time").cast("string")).select(*fields)
    blocks = text.withColumn("block", F.floor(F.col("offset") / OFFSETS_PER_STATE))
    once = blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        _unseen, text.schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout
    )
    return once.withColumn("msg_time", F.timestamp_micros(F.col("msg_time").cast("long")))


def stream_source(messages: DataFrame, sources: list[str] | None = None,
                  may_repeat: bool = True) -> DataFrame:
    """Messages of the raw topics, each (topic, partition, offset) once.

    With ``may_repeat`` off, for messages from a broker, nothing is compared.
    """
    topics = [RAW_TOPICS[s] for s in (sources or list(RAW_TOPICS))]
    raw = messages.filter(F.col("topic").isin(*topics))
    return each_offset_once(raw) if may_repeat else raw
