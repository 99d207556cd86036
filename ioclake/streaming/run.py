"""The streaming threat run: one checkpointed query, every output written per micro-batch.

Raw messages are de-duplicated in the streaming plan (see ``source``), then
``foreachBatch`` normalises each micro-batch once (persisted) and writes the
stored snapshot, JSON snapshot and history (in chunks of at most ``batch_size``
rows, each chunk its own run id), the alert log, the rejects table, the fan-out
messages, the current threats and incidents (see ``tables``), and with a model the
scored rows and the alerts that it predicts. Every write replaces partitions named
after the batch id, so a batch retried after a failure or restart rewrites exactly
its own output: each message's row lands once.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.ml.forest import score_threats
from ioclake.ml.store import load_latest
from ioclake.ml.trees import Forest
from ioclake.sinks.tables import JSON_TIME_FORMAT
from ioclake.sources.store import history_folders
from ioclake.streaming import messages as msg
from ioclake.streaming import tables
from ioclake.streaming.source import stream_source

DEFAULT_BATCH_SIZE = 500

log = logging.getLogger(__name__)


class StreamPaths:
    """Where a streaming run keeps its checkpoint and each of its outputs."""

    def __init__(self, root: str):
        self.root = root
        for name in ("checkpoint", "snapshots", "snapshots_json", "history", "alerts", "alert_log",
                     "rejects", "fanout", "normalized", "source", "scored", "predicted_alerts",
                     "current_threats", "incidents"):
            setattr(self, name, os.path.join(root, name))


def chunk_run_ids(normalized: DataFrame, batch_id: int, batch_size: int) -> DataFrame:
    """Give each row a run id naming a chunk of at most ``batch_size`` rows of this batch.

    A chunk is a range of ``batch_size`` offsets of one (topic, partition). Each
    offset comes once, so no rows have to be sorted or counted.
    """
    chunk = F.floor(F.col("offset") / F.lit(batch_size)).cast("long")
    return normalized.withColumn(
        "run_id",
        F.format_string(
            "stream_%010d_%s_p%d_c%019d", F.lit(batch_id), F.regexp_replace("topic", r"^.*\.", ""),
            F.col("partition"), chunk,
        ),
    )


def _overwrite_partitions(df: DataFrame, path: str, column: str, fmt: str = "parquet", **options) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.format(fmt).save(path)


def _send(topic_messages: DataFrame, batch_id: int, path: str, kafka_servers: str | None) -> None:
    """Send ``topic, value`` to Kafka topics (at least once), or to a folder partitioned by batch (once)."""
    if kafka_servers:
        topic_messages.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
    else:
        _overwrite_partitions(topic_messages.withColumn("batch", F.lit(batch_id).cast("long")), path, "batch")


def write_batch(batch: DataFrame, batch_id: int, paths: StreamPaths, batch_size: int,
                live_topic: str, outputs: set[str], kafka_servers: str | None = None,
                model: Forest | None = None, incident_gap: timedelta = tables.DEFAULT_GAP) -> None:
    """Write every output of one micro-batch, idempotently per batch id.

    Batches without rows (such as the ones that only advance the watermark)
    write nothing. With ``kafka_servers`` outgoing messages go to their Kafka
    topics; otherwise to folders. A ``model`` scores every normalised row.
    """
    slots = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < slots:
        # Spread a batch that arrived in few splits over every task slot before decoding.
        batch = batch.repartition(slots)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    if batch.isEmpty():
        batch.unpersist()
        return
    log.info("stream batch %s: writing %s", batch_id, ", ".join(sorted(outputs)))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    ts = F.to_timestamp(F.lit(now))
    normalized = msg.stream_normalize(batch, ts, also=("msg_time",)).persist(StorageLevel.MEMORY_AND_DISK)
    tag = F.lit(batch_id).cast("long")
    try:
        if "store" in outputs:
            # A chunk's rows in one task make one file of it in each table.
            chunks = chunk_run_ids(normalized, batch_id, batch_size).select(*schemas.STORED_COLUMNS).repartition("run_id")
            chunks = chunks.persist(StorageLevel.MEMORY_AND_DISK)
            _overwrite_partitions(chunks, paths.snapshots, "run_id")
            _overwrite_partitions(chunks, history_folders(batch.sparkSession, paths.history)[1], "run_id")
            _overwrite_partitions(
                chunks.withColumn("run", F.col("run_id")), paths.snapshots_json, "run", "json",
                ignoreNullFields="false", timestampFormat=JSON_TIME_FORMAT,
            )
            chunks.unpersist()
        if "alerts" in outputs:
            alerts = msg.stream_alerts(normalized, ts).persist(StorageLevel.MEMORY_AND_DISK)
            _overwrite_partitions(alerts.withColumn("batch", tag), paths.alerts, "batch")
            _overwrite_partitions(
                alerts.select(msg.alert_json(alerts).alias("value"), tag.alias("batch")),
                paths.alert_log, "batch", "text",
            )
            alerts.unpersist()
        if "rejects" in outputs:
            _overwrite_partitions(msg.stream_rejects(batch).withColumn("batch", tag), paths.rejects, "batch")
        if "fanout" in outputs:
            _send(msg.stream_fanout(normalized, live_topic), batch_id, paths.fanout, kafka_servers)
        if model is not None:
            scored = score_threats(model, normalized, tuple(msg.MESSAGE_KEY)).persist(StorageLevel.MEMORY_AND_DISK)
            _overwrite_partitions(scored.withColumn("batch", tag), paths.scored, "batch")
            _send(msg.predicted_alerts(scored), batch_id, paths.predicted_alerts, kafka_servers)
            scored.unpersist()
        if "current_threats" in outputs:
            tables.add_batch(tables.threat_summaries(normalized), batch_id, paths.current_threats,
                             tables.THREAT_SUMMARY, tables.merge_threats)
        if "incidents" in outputs:
            tables.add_batch(tables.alert_incidents(normalized, incident_gap), batch_id, paths.incidents,
                             tables.INCIDENTS, partial(tables.merge_incidents, gap=incident_gap))
        if "normalized" in outputs:
            _overwrite_partitions(normalized.withColumn("batch", tag), paths.normalized, "batch")
        if "source" in outputs:
            _overwrite_partitions(batch.withColumn("batch", tag), paths.source, "batch")
    finally:
        normalized.unpersist()
        batch.unpersist()


ALL_OUTPUTS = {"store", "alerts", "rejects", "fanout"}


def start_stream(messages: DataFrame, paths: StreamPaths, sources: list[str] | None = None,
                 run_once: bool = False, batch_size: int = DEFAULT_BATCH_SIZE,
                 live_topic: str = msg.DEFAULT_LIVE_TOPIC, outputs: set[str] | None = None,
                 may_repeat: bool = True, trigger_interval: str = "30 seconds",
                 kafka_servers: str | None = None, model: Forest | None = None,
                 incident_gap: timedelta = tables.DEFAULT_GAP):
    """Start the checkpointed streaming query; with ``run_once`` it stops when drained."""
    wanted = ALL_OUTPUTS if outputs is None else outputs
    deduped = stream_source(messages, sources, may_repeat)
    writer = (
        deduped.writeStream
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(
            df, batch_id, paths, batch_size, live_topic, wanted, kafka_servers, model, incident_gap))
    )
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def stream_threat_run(spark: SparkSession, messages: DataFrame, out_dir: str,
                      sources: list[str] | None = None, run_once: bool = False,
                      batch_size: int = DEFAULT_BATCH_SIZE, live_topic: str = msg.DEFAULT_LIVE_TOPIC,
                      outputs: set[str] | None = None, kafka_servers: str | None = None,
                      may_repeat: bool = True, models_dir: str | None = None,
                      incident_gap: timedelta = tables.DEFAULT_GAP):
    """Run the stream into ``out_dir``; with ``run_once`` wait until drained and return its paths.

    With ``models_dir`` every row is scored by the latest model saved there, and
    rows predicted critical or high go to the alert topic. It is an error if
    none is saved. A restart takes the model that is then the latest.
    """
    paths = StreamPaths(out_dir)
    model = load_latest(spark, models_dir) if models_dir else None
    query = start_stream(messages, paths, sources, run_once, batch_size, live_topic, outputs,
                         kafka_servers=kafka_servers, may_repeat=may_repeat, model=model,
                         incident_gap=incident_gap)
    if not run_once:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return paths
