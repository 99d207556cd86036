"""Odd documents and tokenizer ranks for the corpus operators' tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ioclake.llm.byte_tokens import read_ranks

COLUMNS = "doc_id long, text string, row string, secrets int, n_chars long"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ioclake-llm-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: null, empty, white space only, one word, repeated, non-ASCII, one very long word, many words."""
    long = " ".join(f"word{i % 997} and{i % 31}." for i in range(20_000))
    return [None, "", " \n\t ", "one", "Repeated text of a few words", "Repeated text of a few words", "é  ü　x \x00 y\r\n", "z" * 5_000, long]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns named like the operators' own, a null id and a repeated row."""
    rows = [(None if i == 3 else i, t, "kept", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
