"""Stages of the corpus pipeline on documents that earlier stages have already thinned out."""

from __future__ import annotations

import os

import corpus_pipeline


def test_boilerplate_is_rejected_after_labelled_boilerplate_is_gone(spark, tmp_path):
    """The texts are made up for the test."""
    prose = "\n".join(" ".join(a + b for b in ("lo", "mi", "ner", "sat", "tu", "ves", "wen", "zor")) + "." for a in "abcdefgh")
    junk = "\n".join(f"BUY{i}!! NOW{i}!! ### $$$ %%%{i}" for i in range(20))
    docs = spark.createDataFrame([(i, junk if i % 2 else prose) for i in range(41)] + [(99, junk)], "doc_id long, text string")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(41)], "doc_id long, quality int")
    labels.write.parquet(os.path.join(tmp_path, "labels.parquet"))
    left = docs.where("doc_id % 2 = 0 or doc_id = 99")
    kept = {r["doc_id"] for r in corpus_pipeline.content_lines(spark, left, str(tmp_path)).collect()}
    assert kept == set(range(0, 41, 2))
