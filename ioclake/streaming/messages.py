"""Raw feed messages to unified rows, rejects, fan-out messages and alerts.

These are plain DataFrame transformations, so the same code runs on a static
table of messages and on a streaming DataFrame. Decoding is one ``from_json``
over the union of all feeds' flat keys (every key read as text, then cast);
each topic's messages then take their feed's own normaliser, the same
projection the batch path uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ioclake import schemas
from ioclake.functions.jsonlines import decode_object
from ioclake.functions.times import iso_utc_text
from ioclake.operators.flatten import NO_DESCRIPTION
from ioclake.operators.normalize import UNIFIED_COLUMNS_OF

# Raw topic of each feed.
RAW_TOPICS = {
    "abuseipdb": "threat.raw.abuseipdb",
    "otx": "threat.raw.otx",
    "virustotal": "threat.raw.virustotal",
    "nvd": "threat.raw.nvd",
}
NORMALIZED_TOPIC = "threat.normalized"
DEFAULT_LIVE_TOPIC = "threat.live"
ALERT_TOPIC = "threat.alerts"
ALERT_SEVERITIES = ["critical", "high"]
MESSAGE_KEY = ["topic", "partition", "offset"]

# Every flat key of every feed, with its type (no key has two types).
FLAT_TYPES: dict[str, T.DataType] = {}
for _fields in schemas.FLAT_FIELDS.values():
    for _name, _dtype in _fields:
        FLAT_TYPES.setdefault(_name, _dtype)
PAYLOAD_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in FLAT_TYPES])

# Defaults the flattening gives to null flat values, per feed.
FLAT_DEFAULTS = {
    "abuseipdb": {},
    "otx": {"indicator": "", "pulse_name": "unknown", "pulse_id": "", "tags": "",
            "pulse_modified": "", "description": ""},
    "virustotal": {"malicious_count": 0, "suspicious_count": 0, "harmless_count": 0,
                   "undetected_count": 0, "reputation": 0, "country": "", "as_owner": "",
                   "tags": "", "last_analysis_date": ""},
    "nvd": {"description": NO_DESCRIPTION, "cwe": "", "affected_products": ""},
}


def raw_topic_messages(messages: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Messages on the raw topics of the chosen feeds; other topics are ignored."""
    topics = [RAW_TOPICS[s] for s in (sources or list(RAW_TOPICS))]
    return messages.filter(F.col("topic").isin(*topics))


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with ``payload``: the decoded JSON object, or null."""
    return messages.withColumn("payload", decode_object(F.col("value"), PAYLOAD_TEXT))


def _typed(name: str) -> Column:
    text = F.col("payload")[name]
    dtype = FLAT_TYPES[name]
    if isinstance(dtype, T.IntegralType):
        number = text.try_cast("decimal(38,6)")  # whole numbers may arrive as 95.0
        return F.when(number == F.floor(number), number.try_cast(dtype))
    return text if isinstance(dtype, T.StringType) else text.try_cast(dtype)


def _flat_columns(feed: str) -> list[Column]:
    """A feed's flat keys of the payload, typed, with the feed's flatten defaults."""
    defaults = FLAT_DEFAULTS[feed]
    cols = []
    for name, dtype in schemas.FLAT_FIELDS[feed]:
        value = _typed(name)
        if name in defaults:
            value = F.coalesce(value, F.lit(defaults[name]))
        cols.append(value.cast(dtype).alias(name))
    return cols


def stream_normalize(messages: DataFrame, pipeline_ts: Column | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """One unified row per raw-topic message whose value is a JSON object.

    ``topic``, ``partition`` and ``offset`` name the message, whose columns in
    ``also`` are kept too; no deduplication.
    Each topic's messages go through that feed's own normaliser (a plain
    projection), and the four results are stacked.
    """
    ts = pipeline_ts if pipeline_ts is not None else F.current_timestamp()
    valid = decoded(raw_topic_messages(messages)).filter(F.col("payload").isNotNull())
    frames = []
    for feed, topic in RAW_TOPICS.items():
        flat = valid.filter(F.col("topic") == topic).select(*MESSAGE_KEY, *also, *_flat_columns(feed))
        frames.append(flat.select(*MESSAGE_KEY, *also, *UNIFIED_COLUMNS_OF[feed](ts)))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def stream_rejects(messages: DataFrame) -> DataFrame:
    """Raw-topic messages whose value is not one JSON object (unknown topics are ignored)."""
    bad = decoded(raw_topic_messages(messages)).filter(F.col("payload").isNull())
    return bad.select("topic", "partition", "offset", "value", "msg_time")


def unified_json(rows: DataFrame, also: tuple[str, ...] = ()) -> Column:
    """JSON object of the 13 unified columns and those in ``also``, nulls written as null, times as ISO-8601 text."""
    fields = [
        iso_utc_text(F.col(name)).alias(name) if isinstance(dtype, T.TimestampType) else F.col(name)
        for name, dtype in schemas.UNIFIED_FIELDS
    ]
    return F.to_json(F.struct(*fields, *also), {"ignoreNullFields": "false"})


def stream_fanout(normalized: DataFrame, live_topic: str = DEFAULT_LIVE_TOPIC) -> DataFrame:
    """Two messages per normalised row: on the normalised topic and on the live-feed topic."""
    return normalized.select(
        F.explode(F.array(F.lit(NORMALIZED_TOPIC), F.lit(live_topic))).alias("topic"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        unified_json(normalized).alias("value"),
    )


def stream_alerts(normalized: DataFrame, alert_ts: Column | None = None) -> DataFrame:
    """One alert per normalised row whose feed severity is critical or high."""
    ts = alert_ts if alert_ts is not None else F.current_timestamp()
    return normalized.filter(F.col("severity").isin(*ALERT_SEVERITIES)).select(
        *MESSAGE_KEY, *schemas.UNIFIED_COLUMNS, ts.alias("alert_timestamp")
    )


def alert_json(alerts: DataFrame) -> Column:
    """The alert-log line of an alert: unified fields plus alert_timestamp, as JSON."""
    fields = [
        iso_utc_text(F.col(name)).alias(name) if isinstance(dtype, T.TimestampType) else F.col(name)
        for name, dtype in schemas.UNIFIED_FIELDS + [("alert_timestamp", T.TimestampType())]
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


PREDICTIONS = ("predicted_severity", "predicted_score", "confidence", "block_recommended")


def predicted_alerts(scored: DataFrame) -> DataFrame:
    """A message on the alert topic for each scored row whose predicted severity is critical or high."""
    return scored.filter(F.col("predicted_severity").isin(*ALERT_SEVERITIES)).select(
        F.lit(ALERT_TOPIC).alias("topic"),
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        unified_json(scored, PREDICTIONS).alias("value"),
    )
