"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and returns
documents; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.llm import boilerplate, packing, quality, secrets, simhash
from ioclake.llm.byte_tokens import read_ranks
from ioclake.llm.tables import read, written


def classified_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones, doesn't reject."""
    model = quality.fit_quality_model(docs, read(spark, sf_dir, "labels"), held_out=None)
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.KEEP_SCORE)


def content_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough, don't repeat themselves and are mostly content.

    The line model learns from the folder's whole documents: those still here
    hold hardly any boilerplate to learn from.
    """
    model = boilerplate.fit_line_field(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return docs.where(boilerplate.line_verdict(F.col("text"), model)["kept"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secrets.mask_secrets(docs, length_col="n_chars")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of at most 2048."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack_documents(docs, ranks)


STAGES = [
    ("quality classifier", classified_quality),
    ("quality rules", content_lines),
    ("near duplicates", without_near_duplicates),
    ("secret scans", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stage's result written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
