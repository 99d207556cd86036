"""Publishing flat feed rows as raw topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.streaming.messages import RAW_TOPICS


def feed_messages(flat: DataFrame, feed: str, key_column: str | None = None) -> DataFrame:
    """One message per flat row: its feed's topic, an optional key and a JSON value.

    The value holds the feed's flat payload keys with nulls written as null,
    so decoding it with the flat schema gives back the row.
    """
    payload = [F.col(name) for name, _ in schemas.FLAT_FIELDS[feed] if name in flat.columns]
    key = F.col(key_column).cast("string") if key_column else F.lit(None).cast("string")
    return flat.select(
        F.lit(RAW_TOPICS[feed]).alias("topic"),
        key.alias("msg_key"),
        F.to_json(F.struct(*payload), {"ignoreNullFields": "false"}).alias("value"),
    )


def publish_to_folders(messages: DataFrame, path: str) -> DataFrame:
    """Append messages to one folder per topic below ``path``; return all that lie there.

    For consumers that read files instead of a broker's topics.
    """
    messages.write.mode("append").partitionBy("topic").parquet(path)
    return messages.sparkSession.read.schema(messages.schema).parquet(path).select(messages.columns)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send messages to Kafka (needs the Kafka connector on the classpath)."""
    (
        messages.select("topic", F.col("msg_key").alias("key"), "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
