"""Streaming jobs over a tables folder: the landed raw messages replayed as a stream.

Each job starts a checkpointed query over the message files with an
``availableNow`` trigger, waits until the stream is drained, and returns what
the query wrote. Restarting with the same output folder resumes after the last
committed batch.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ioclake import schemas
from ioclake.jobs.models import trained_models_dir
from ioclake.session import is_folder, path_exists, table_path, work_dir
from ioclake.sources import feeds
from ioclake.sources.store import read_stored
from ioclake.streaming import messages as msg
from ioclake.streaming import tables
from ioclake.streaming.publish import feed_messages, publish_to_folders
from ioclake.streaming.run import DEFAULT_BATCH_SIZE, StreamPaths, stream_threat_run as run_stream
from ioclake.streaming.source import file_messages

MESSAGE_TABLE = "feed_messages"


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw messages of a tables folder, read as a stream.

    The file source watches a folder: the message table's own, or for a table of
    one file the tables folder, of which it takes only that file.
    """
    path = table_path(tables_dir, MESSAGE_TABLE)
    if is_folder(spark, path):
        return file_messages(spark, path)
    return file_messages(spark, tables_dir, glob=os.path.basename(path))


def _drain(spark: SparkSession, tables_dir: str, outputs: set[str], out_dir: str | None,
           batch_size: int = DEFAULT_BATCH_SIZE, sources: list[str] | None = None,
           models_dir: str | None = None, incident_gap: timedelta = tables.DEFAULT_GAP) -> StreamPaths:
    out_dir = out_dir or work_dir(spark, "stream")
    return run_stream(spark, message_stream(spark, tables_dir), out_dir, sources=sources, run_once=True,
                      batch_size=batch_size, outputs=outputs, models_dir=models_dir, incident_gap=incident_gap)


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.fieldNames())


def stream_source(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw-topic message once, as delivered by the checkpointed stream."""
    paths = _drain(spark, tables_dir, {"source"}, out_dir)
    return _read_batches(spark, paths.source, schemas.FEED_MESSAGES)


NORMALIZED_SCHEMA = (
    "topic string, partition int, offset bigint, record_id string, source string, "
    "indicator_type string, indicator_value string, threat_type string, severity string, "
    "severity_score double, country string, tags string, description string, first_seen timestamp, "
    "last_seen timestamp, pipeline_timestamp timestamp"
)


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def stream_normalize(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unified rows of every decodable raw-topic message."""
    paths = _drain(spark, tables_dir, {"normalized"}, out_dir)
    return _read_batches(spark, paths.normalized, _schema(NORMALIZED_SCHEMA))


def stream_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw-topic messages that are not one JSON object."""
    paths = _drain(spark, tables_dir, {"rejects"}, out_dir)
    return _read_batches(
        spark, paths.rejects,
        _schema("topic string, partition int, offset bigint, value string, msg_time timestamp"),
    )


def stream_fanout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two outgoing messages per normalised row."""
    paths = _drain(spark, tables_dir, {"fanout"}, out_dir)
    return _read_batches(
        spark, paths.fanout,
        _schema("topic string, source_topic string, source_partition int, source_offset bigint, value string"),
    )


def stream_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One alert per critical or high normalised row."""
    paths = _drain(spark, tables_dir, {"alerts"}, out_dir)
    return _read_batches(
        spark, paths.alerts, _schema(NORMALIZED_SCHEMA + ", alert_timestamp timestamp")
    )


def stream_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """History rows the stream stored, in chunks of at most batch_size rows."""
    paths = _drain(spark, tables_dir, {"store"}, out_dir, batch_size)
    return read_stored(spark, paths.history)


def stream_threat_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      sources: list[str] | None = None, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Drain the raw topics: store, alert, quarantine and fan out; return the stored history rows."""
    paths = _drain(spark, tables_dir, {"store", "alerts", "rejects", "fanout"}, out_dir, batch_size,
                   sources)
    return read_stored(spark, paths.history)


SCORED_SCHEMA = (
    NORMALIZED_SCHEMA + ", predicted_severity string, predicted_score double, confidence double, block_recommended boolean"
)


def stream_scoring_run(spark: SparkSession, tables_dir: str, models_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Score every decodable message as it arrives and send predicted critical and high rows to the alert topic.

    Without a models folder, a model is fitted on the stored history first.
    """
    paths = _drain(spark, tables_dir, set(), out_dir, models_dir=trained_models_dir(spark, tables_dir, models_dir))
    return _read_batches(spark, paths.scored, _schema(SCORED_SCHEMA))


def stream_latest_threats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest state of every feed's indicators, kept up to date while messages arrive."""
    return tables.current_threats(spark, _drain(spark, tables_dir, {"current_threats"}, out_dir).current_threats)


def stream_incidents(spark: SparkSession, tables_dir: str, gap: timedelta = tables.DEFAULT_GAP,
                     out_dir: str | None = None) -> DataFrame:
    """Repeated alerts of an indicator as incidents: alerts at most ``gap`` apart belong together."""
    paths = _drain(spark, tables_dir, {"incidents"}, out_dir, incident_gap=gap)
    return tables.incidents(spark, paths.incidents, gap)


def stream_publish(spark: SparkSession, tables_dir: str, key_columns: dict[str, str] | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Publish every feed's flat rows (optionally keyed by a column) to a folder per raw topic."""
    key_columns = key_columns or {}
    frames = []
    for name in feeds.ALL_FEEDS:
        feed = feeds.read_feed(spark, tables_dir, name)
        frames.append(feed_messages(feed.flat(), name, key_columns.get(name)))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return publish_to_folders(result, out_dir or work_dir(spark, "topics"))


# ------------------------------------------------------------ reference SQL
# The exactly stated stream results in SQL (DuckDB dialect) over the landed
# messages, used by the tests as an independent statement of each result.

_RAW_TOPICS_SQL = ", ".join(f"'{t}'" for t in msg.RAW_TOPICS.values())

STREAM_SOURCE_SQL = f"SELECT DISTINCT * FROM feed_messages WHERE topic IN ({_RAW_TOPICS_SQL})"

STREAM_REJECTS_SQL = f"""
SELECT topic, partition, "offset", value, msg_time FROM ({STREAM_SOURCE_SQL})
WHERE NOT coalesce(json_valid(value) AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT', false)
"""
