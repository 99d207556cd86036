"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_bucket(id_col: str, buckets: int = 5):
    """crc32 of the id's text modulo ``buckets``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % buckets


def sample(docs: DataFrame, labels: DataFrame, size: int, held_out: int | None = None) -> DataFrame:
    """At most ``size`` labelled ids with their documents' texts: ``text, label``.

    ``labels`` has ``doc_id`` and ``quality``; ids whose hash bucket is
    ``held_out`` take no part, nor do null ids or labels. An id labelled more
    than once takes the smallest label. The ids are those with the smallest
    hashes, so the same tables give the same sample.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    if held_out is not None:
        known = known.where(hash_bucket("doc_id") != held_out)
    chosen = (
        known.groupBy("doc_id").agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    # At most ``size`` ids, so they fit every executor.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
