"""The corpus operators with production settings, each over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm import (
    boilerplate, divergence, infilling, labelled, language_model, notices, packing, piece_counts, piece_model, products,
    quality, secrets, sharding, simhash,
)
from ioclake.llm.byte_tokens import read_ranks
from ioclake.llm.tables import read


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labels outside one fifth of the ids."""
    docs = read(spark, tables_dir, "documents")
    model = quality.fit_quality_model(docs, read(spark, tables_dir, "labels"), held_out=0)
    held_out = F.coalesce(labelled.hash_bucket("doc_id") == 0, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of repeats and symbols per document, and whether enough of it is content."""
    docs = read(spark, tables_dir, "documents")
    model = boilerplate.fit_line_field(docs, read(spark, tables_dir, "labels"))
    return docs.select("doc_id", boilerplate.line_verdict(F.col("text"), model).alias("lines")).select("doc_id", "lines.*")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by known kind, a digest of the known spans, and all spans."""
    found = secrets.with_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, *_ in secrets.KNOWN),
        F.sha2(joined("known_secrets").cast("binary"), 256).alias("base_sha256"), joined("secrets").alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), ranks)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step_group",
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document: exact places, labels of exact and near ones, and a score."""
    found = read(spark, tables_dir, "documents").select("doc_id", notices.notice_scan(F.col("text")).alias("scan"))
    exact = F.filter("scan.notices", lambda n: (n["errors"] == 0) & n["notice"].isin(*notices.BASE))
    hits = found.select("doc_id", "scan.*", exact.alias("exact"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda n: n["label"]))), ",")
    closeness = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["notice"]))
    return hits.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"), F.array_max("exact.first_word").alias("last_word"),
        labels("exact").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = read(spark, tables_dir, "documents").select("doc_id", piece_model.encoded(F.col("text"), ranks).alias("ids"))
    both = ids.select("doc_id", "ids", piece_model.decoded(F.col("ids"), ranks).alias("decoded"))
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of near equal size."""
    placed = sharding.shard_documents(read(spark, tables_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("row").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return products.top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def text_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a language model that one fifth of the ids don't teach."""
    held_out = F.coalesce(labelled.hash_bucket("doc_id") == 1, F.lit(False))
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = language_model.fit_language_model(docs.where(~F.col("held_out")))
    return language_model.log_probability(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text rebuilt from that."""
    moved = infilling.fill_in_middle(read(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(infilling.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the terms each overuses."""
    return divergence.source_divergence(read(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of pieces in every document, and whether it goes beyond a window of 4096."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        counts = piece_counts.piece_counts(read(spark, tables_dir, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
