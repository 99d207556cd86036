"""Shards by virtual slots: records hash to fixed slots, and a stored map says which shard holds a slot.

Only the map changes when shards are rebalanced or added, so few records move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ioclake.llm.tables import literal_rows, written
from ioclake.session import path_exists, work_dir

SLOTS = 4096
RECORD_BYTES = 8
MAP_SCHEMA = "slot int, shard int, first_row long, version int"


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record's key."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def assign_slots(weights: dict[int, int], shards: int, current: dict[int, int] | None = None,
                 tolerance: float = 0.01) -> dict[int, int]:
    """The shard of every slot, near equal in weight, moving few slots of a current map.

    A shard over its fair share by more than ``tolerance`` gives up its lightest
    slots first; those and new slots go, heaviest first, to the lightest shard.
    """
    fair = sum(weights.values()) / shards * (1 + tolerance)
    load, placed = [0] * shards, {}
    for slot in sorted(weights, key=lambda s: (-weights[s], s)):
        shard = (current or {}).get(slot)
        if shard is not None and shard < shards and load[shard] + weights[slot] <= fair:
            placed[slot] = shard
            load[shard] += weights[slot]
    lightest = [(w, shard) for shard, w in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted(weights.keys() - placed.keys(), key=lambda s: (-weights[s], s)):
        weight, shard = heapq.heappop(lightest)
        placed[slot] = shard
        heapq.heappush(lightest, (weight + weights[slot], shard))
    return placed


def latest_map(spark: SparkSession, map_dir: str) -> DataFrame | None:
    """The newest version of the slot map in a folder, or None."""
    if not path_exists(spark, map_dir):
        return None
    versions = spark.read.schema(MAP_SCHEMA).parquet(map_dir)
    newest = versions.agg(F.max("version")).first()[0]
    return None if newest is None else versions.where(F.col("version") == newest)


def rebalance(spark: SparkSession, slot_sizes: DataFrame, shards: int, map_dir: str) -> DataFrame:
    """Store and return the next version of the slot map for the slots' present sizes.

    ``slot_sizes`` has ``slot, bytes, rows``, one row per slot, so at most as
    many rows as there are slots reach the driver. Earlier versions stay.
    """
    current = latest_map(spark, map_dir)
    known = {r["slot"]: r for r in current.collect()} if current else {}
    sizes = {r["slot"]: r for r in slot_sizes.collect()}
    placed = assign_slots({s: r["bytes"] for s, r in sizes.items()}, shards, {s: r["shard"] for s, r in known.items()})
    version = 1 + max((r["version"] for r in known.values()), default=0)
    filled, rows = [0] * shards, []
    for slot in sorted(placed):
        rows.append({"slot": slot, "shard": placed[slot], "first_row": filled[placed[slot]], "version": version})
        filled[placed[slot]] += sizes[slot]["rows"]
    literal_rows(spark, rows, MAP_SCHEMA.replace(" ", ":").replace(",:", ",")).write.mode("append").parquet(map_dir)
    return latest_map(spark, map_dir) or spark.createDataFrame([], MAP_SCHEMA)


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    map_dir: str | None = None) -> DataFrame:
    """Put every document into a shard so that the shards' bytes are near equal.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard``, ``row`` (the document's place in its shard, without gaps from 0)
    and ``virtual_slot``. The slot comes from a hash of id and text, so neither
    a repeated id nor a repeated text fills one slot; identical rows share one.
    A null text has no bytes. ``map_dir`` keeps the map's versions; without it
    the map goes to a new folder below the checkpoint folder.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    records = written(
        docs.select(id_col, (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("virtual_slot", slot_of(F.col(id_col), F.col("text_crc32"))),
        "records",
    )
    sizes = records.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"), F.count("size").alias("rows"))
    slots = rebalance(spark, sizes, shards, map_dir or work_dir(spark, "slot-map"))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size"))
    numbered = records.withColumn("in_slot", in_slot)
    # One row per slot, so the map fits every executor.
    placed = numbered.join(F.broadcast(slots), numbered["virtual_slot"] == slots["slot"])
    return placed.select(
        id_col, "size", "text_crc32", "shard", (F.col("first_row") + F.col("in_slot") - 1).alias("row"), "virtual_slot"
    )
